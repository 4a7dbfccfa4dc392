"""Common table expressions shared by the plans' SQL queries. Timestamps are converted to naive UTC."""


def _select_as_utc(table: str, *columns: str) -> str:
    utc_exprs = ", ".join(
        f"make_timestamp(epoch_us({column})) AS {column}" for column in columns
    )
    return f"SELECT * REPLACE ({utc_exprs}) FROM {table}"


RECORDS_CTE = (
    f"records AS ({_select_as_utc('click_records', 'record_ts', 'received_at')})"
)

COMMITS_CTE = """
positions AS (
    SELECT consumer_group, topic, partition_no,
           first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS next_offset
    FROM offset_commits GROUP BY ALL)"""

HISTORY_CTE = f"""
history AS ({_select_as_utc("click_history", "event_time")}),
past_clicks AS (FROM history WHERE url IS NOT NULL)"""

LISTED_CTE = "listed AS (SELECT DISTINCT url FROM url_lookup WHERE url <> '')"

REQUESTS_CTE = f"""
requests AS (SELECT DISTINCT * FROM ({_select_as_utc("web_requests", "requested_at")})),
moves AS (
    SELECT referrer AS from_url, url AS to_url, requested_at
    FROM requests WHERE url IS NOT NULL AND starts_with(referrer, '/'))"""

CLICKS_CTE = rf"""{RECORDS_CTE},
parsed AS (
    SELECT *, try(decode(record_key)) AS key_text, try(decode(record_value)) AS value_text,
           CASE WHEN json_valid(key_text) THEN key_text END AS key_json,
           CASE WHEN json_valid(value_text) THEN value_text END AS doc
    FROM records),
inspected AS (
    SELECT *, CASE WHEN record_key IS NOT NULL AND key_json IS NULL THEN 'bad_key'
                   WHEN record_value IS NULL THEN 'no_value'
                   WHEN value_text IS NULL THEN 'not_utf8'
                   WHEN doc IS NULL THEN 'not_json'
                   WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
                   WHEN json_type(doc, '$.url') IS NULL THEN 'no_url'
                   WHEN json_type(doc, '$.time') IS NULL THEN 'no_time' END AS reason
    FROM parsed),
clicks AS (
    SELECT *,
           CASE WHEN json_type(doc, '$.url') IN ('OBJECT', 'ARRAY') THEN ''
                ELSE coalesce(doc ->> '$.url', 'null') END AS url,
           coalesce(CASE WHEN json_type(doc, '$.time') = 'BOOLEAN' THEN ((doc ->> '$.time') = 'true')::BIGINT
                         WHEN json_type(doc, '$.time') = 'DOUBLE'
                             THEN try_cast(trunc((doc ->> '$.time')::DOUBLE) AS BIGINT)
                         WHEN regexp_full_match(doc ->> '$.time', '[+-]?\d+')
                             THEN try_cast(doc ->> '$.time' AS BIGINT) END, 0) AS click_time
    FROM inspected WHERE reason IS NULL),
watermark AS (SELECT max(record_ts) - INTERVAL 20 SECOND FROM clicks),
closed_minutes AS (
    SELECT *, date_trunc('minute', record_ts) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end
    FROM clicks WHERE window_end <= (FROM watermark)),
slides AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, record_ts) - to_seconds(back) AS window_start,
           window_start + INTERVAL 10 SECOND AS window_end
    FROM (SELECT *, unnest([0, 5]) AS back FROM clicks)),
closed_slides AS (FROM slides WHERE window_end <= (FROM watermark))"""

RESULTS_CTE = f"""
result_docs AS (
    SELECT DISTINCT *, try(decode(record_value)) AS value_text,
           CASE WHEN json_valid(value_text) THEN value_text END AS doc
    FROM ({_select_as_utc("result_records", "record_ts")}) WHERE topic IN ('counts', 'total')),
result_members AS (
    SELECT *, coalesce(doc -> '$.key', doc -> '$.":key"') AS key_member,
           CASE topic WHEN 'counts' THEN coalesce(doc -> '$.count', doc -> '$.":count"')
                      ELSE coalesce(doc -> '$.total', doc -> '$.":total"') END AS number
    FROM result_docs),
results AS (
    SELECT *, CASE WHEN json_type(number) IN ('BIGINT', 'UBIGINT') THEN try_cast(number AS BIGINT) END AS n,
           CASE WHEN topic = 'counts' AND json_type(key_member) = 'VARCHAR' THEN key_member ->> '$' END AS url
    FROM result_members)"""

STDOUT_LINES_CTE = r"""
stamped AS (
    SELECT DISTINCT line_id, site, collected_at, line_text, split_part(line_text, ' ', 1) AS stamp,
           CASE WHEN regexp_matches(line_text,
                    '(?s)^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d\.\d{3}(Z|[+-]\d\d:[0-5]\d) click .')
                THEN make_timestamp(epoch_us(try_cast(stamp AS TIMESTAMPTZ))) END AS event_time
    FROM stdout_lines),
app_lines AS (
    SELECT *, CASE WHEN event_time IS NOT NULL THEN substr(line_text, length(stamp) + 8) END AS url
    FROM stamped)"""

LOOKUP_LINES_CTE = f"""
list_lines AS (
    SELECT *, CASE WHEN coalesce(line_text, '') IN ('', '""') THEN 'blank'
                   WHEN regexp_full_match(line_text, '[^,"]*|"([^"]|"")*"') THEN 'entry'
                   ELSE 'malformed' END AS status,
           CASE WHEN status <> 'entry' THEN NULL
                WHEN starts_with(line_text, '"') THEN replace(line_text[2:-2], '""', '"')
                ELSE line_text END AS url
    FROM ({_select_as_utc("lookup_file_lines", "published_at")})),
editions AS (
    SELECT published_at, row_number() OVER (ORDER BY published_at) AS edition_no,
           lead(published_at) OVER (ORDER BY published_at) AS replaced_at
    FROM (SELECT DISTINCT published_at FROM list_lines))"""
