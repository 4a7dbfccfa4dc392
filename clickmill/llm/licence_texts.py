"""Training data for the licence classifier: the names and standard notices of public licence families."""

from __future__ import annotations

UNKNOWN = "unknown"

# Templates for sentences that release a work under a named licence.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "This software is distributed under the terms of {}.",
    "Content is available under {} unless otherwise noted.",
    "License: {}",
)

# Each family's SPDX identifier, followed by its common names.
LICENCE_NAMES = {
    "AGPL": (
        "AGPL-3.0-only",
        "the GNU Affero General Public License, version 3",
        "the GNU AGPL",
        "AGPLv3",
    ),
    "Apache": (
        "Apache-2.0",
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
    ),
    "BSD": (
        "BSD-3-Clause",
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "a BSD-style license",
    ),
    "CC-BY": (
        "CC-BY-4.0",
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC-BY-NC-4.0",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC-BY-ND-4.0",
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC-BY-SA-4.0",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "EPL": ("EPL-2.0", "the Eclipse Public License 2.0"),
    "GFDL": ("GFDL-1.3-only", "the GNU Free Documentation License"),
    "GPL": (
        "GPL-3.0-or-later",
        "the GNU General Public License, version 3",
        "the GNU General Public License, version 2",
        "the GNU GPL",
        "GPLv3",
        "GPLv2",
    ),
    "ISC": ("ISC", "the ISC License"),
    "LGPL": (
        "LGPL-2.1-or-later",
        "the GNU Lesser General Public License, version 3",
        "the GNU LGPL",
        "LGPLv3",
    ),
    "MIT": ("MIT", "the MIT License"),
    "MPL": ("MPL-2.0", "the Mozilla Public License 2.0"),
    "public-domain": ("CC0-1.0", "CC0 1.0 Universal", "the Unlicense"),
}

# Excerpts from the licence texts and their standard header notices.
LICENCE_NOTICES = {
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "EPL": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
    ),
    "GFDL": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License, Version 1.3 or any later version published by the Free Software Foundation",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright by the authors. All rights reserved.",
        "No part of this publication may be reproduced in any form without prior written permission.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights.",
    ),
}

# Negative examples: fictitious licence names, and sentences that share words with notices but grant no licence.
UNKNOWN_LICENCE_NAMES = (
    "the Example License",
    "the Example Public License, version 2.0",
    "a separate agreement",
)
HARD_NEGATIVES = (
    "She studied at MIT and holds a driving license.",
    "The Apache web server was released in a new version.",
    "The general public has free access to the library.",
    "Human rights are not reserved for a few.",
    "All seats are reserved.",
    "The gnu is an antelope, and the lesser kudu is another.",
    "Mozilla and Eclipse make software for developers.",
    "You need written permission to copy the file.",
    "The House of Commons debated international support for creative work.",
    "Version 4.0 of the program is available for BSD and other systems.",
    "The restaurant is licensed and open to the public.",
    "Please cc me on the terms and conditions for the new domain.",
)


def templates() -> list[tuple[str, str]]:
    """Return all built-in licence statements as (family, text) pairs."""
    examples = [
        (family, notice)
        for family, notices in LICENCE_NOTICES.items()
        for notice in notices
    ]
    for family, (spdx_id, *names) in LICENCE_NAMES.items():
        examples.append((family, f"SPDX-License-Identifier: {spdx_id}"))
        examples += [
            (family, grant.format(name)) for name in names for grant in GRANT_TEMPLATES
        ]
    return examples


def negative_examples() -> list[tuple[str, str]]:
    grants = [
        grant.format(name)
        for name in UNKNOWN_LICENCE_NAMES
        for grant in GRANT_TEMPLATES
    ]
    return [
        (UNKNOWN, text)
        for text in [*grants, "SPDX-License-Identifier: Example-1.0", *HARD_NEGATIVES]
    ]
