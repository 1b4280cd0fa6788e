"""Licence notice templates and hard negatives for training the licence classifier."""

from __future__ import annotations

from itertools import product

# Common names and SPDX identifiers for each licence family.
LICENCE_NAMES = {
    "MIT": ("the MIT License", "the MIT licence", "the Expat License", "MIT"),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
        "the Apache License",
        "Apache-2.0",
    ),
    "BSD": (
        "the BSD 3-Clause License",
        "the BSD License",
        "a BSD-style license",
        "BSD-3-Clause",
        "BSD-2-Clause",
    ),
    "ISC": ("the ISC License", "ISC"),
    "MPL": (
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ),
    "EPL": ("the Eclipse Public License 2.0", "the Eclipse Public License", "EPL-2.0"),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public License, version 2",
        "the GNU General Public License",
        "the GNU GPL",
        "GPLv3",
        "GPLv2",
        "GPL-3.0-or-later",
        "GPL-2.0-only",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "LGPL-3.0-or-later",
        "LGPL-2.1-only",
    ),
    "AGPL": (
        "the GNU Affero General Public License",
        "the GNU AGPL",
        "AGPL-3.0-or-later",
        "AGPL-3.0-only",
    ),
    "GFDL": ("the GNU Free Documentation License", "the GFDL", "GFDL-1.3"),
    "CC-BY": (
        "a Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC BY 3.0",
    ),
    "CC-BY-SA": (
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
        "CC BY-SA",
    ),
    "CC-BY-ND": (
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
        "CC BY-ND",
    ),
    "CC-BY-NC": (
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "CC BY-NC",
    ),
    "public-domain": ("CC0 1.0 Universal", "CC0-1.0", "the Unlicense"),
}

# Sentences that declare a work's licence by name.
DECLARATION_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "This project is published under {}.",
    "Text is available under {}.",
    "Use of this source code is governed by {}.",
    "SPDX-License-Identifier: {}",
)

# Excerpts from licence texts and their recommended notices, plus common proprietary notices.
LICENCE_CLAUSES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "EPL": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License 2.0",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation",
    ),
    "GFDL": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ),
}

# Sentences that mention a licence without declaring it.
MENTION_TEMPLATES = (
    "The talk compares {} with its rivals.",
    "Have you ever read {}?",
    "A history of {} and of its authors.",
    "This work is not licensed under {}.",
    "It was never released under {}.",
)

# Hard negatives: names that aren't known licences, and unrelated sentences that use licence vocabulary.
UNKNOWN_LICENCE_NAMES = (
    "a trade agreement",
    "the new law",
    "a commercial license",
    "the Example Public License, version 2.0",
)
NON_LICENCE_SENTENCES = (
    "You need a valid license to drive on public roads.",
    "All seats are reserved, and the rights of passengers are posted at the gate.",
    "The general public may use the library free of charge.",
    "Version 2.0 of the software was released in the spring, and version 3 is planned.",
    "They studied at MIT and then worked on the Apache web server.",
    "Permission to land was granted under the terms of the treaty.",
)


def build_licence_templates() -> list[tuple[str, str]]:
    """Return a (family, text) pair for every built-in licence notice."""
    declarations = [
        (family, template.format(name))
        for family in LICENCE_NAMES
        for name, template in product(LICENCE_NAMES[family], DECLARATION_TEMPLATES)
    ]
    return declarations + [
        (family, clause)
        for family, clauses in LICENCE_CLAUSES.items()
        for clause in clauses
    ]


def build_hard_negatives() -> list[str]:
    """Return sentences that share vocabulary with licence notices but declare no known licence."""
    mentions = [
        template.format(name)
        for names in LICENCE_NAMES.values()
        for name, template in product(names, MENTION_TEMPLATES)
    ]
    return [
        *mentions,
        *(
            template.format(name)
            for template, name in product(DECLARATION_TEMPLATES, UNKNOWN_LICENCE_NAMES)
        ),
        *NON_LICENCE_SENTENCES,
    ]
