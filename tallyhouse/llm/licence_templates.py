"""Text templates for detecting licence families: names, grant statements and standard passages."""

# The names and identifiers of each family.
LICENCE_NAMES = {
    "mit": ["the MIT License", "MIT", "the Expat License", "an MIT-style license"],
    "apache": [
        "the Apache License, Version 2.0",
        "Apache-2.0",
        "the Apache 2.0 license",
        "the Apache Software License",
    ],
    "bsd": [
        "the BSD 3-Clause License",
        "BSD-2-Clause",
        "the New BSD License",
        "a BSD-style license",
    ],
    "isc": ["the ISC License", "ISC"],
    "mpl": [
        "the Mozilla Public License, v. 2.0",
        "MPL-2.0",
        "the Mozilla Public License Version 1.1",
    ],
    "gpl": [
        "the GNU General Public License, version 3",
        "the GNU General Public License v2.0",
        "GPL-3.0-or-later",
        "GPL-2.0-only",
        "the GNU GPL",
        "GPLv3",
        "GPLv2",
    ],
    "lgpl": [
        "the GNU Lesser General Public License, version 2.1",
        "LGPL-3.0-or-later",
        "the GNU LGPL",
        "LGPLv3",
    ],
    "agpl": [
        "the GNU Affero General Public License, version 3",
        "AGPL-3.0-only",
        "the GNU AGPL",
        "AGPLv3",
    ],
    "gfdl": ["the GNU Free Documentation License, Version 1.3", "GFDL-1.3-or-later"],
    "cc-by": [
        "CC BY 4.0",
        "CC-BY-3.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-sa": [
        "CC BY-SA 4.0",
        "CC-BY-SA-3.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "cc-by-nd": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "cc-by-nc": [
        "CC BY-NC 4.0",
        "CC-BY-NC-SA-3.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License",
    ],
    "public-domain": [
        "CC0 1.0 Universal",
        "CC0",
        "the Unlicense",
        "the Creative Commons Public Domain Dedication",
    ],
    "proprietary": ["a proprietary license"],
}

# Statements that grant a named licence.
GRANT_TEMPLATES = [
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "This project is made available under {}.",
    "Text is available under {}.",
    "Use of this source code is governed by {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
]

# Passages from the licences themselves and from their standard notices.
LICENCE_PASSAGES = {
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ],
    **{
        family: [
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
            "published by the Free Software Foundation, either version 3 of the License, or any later version.",
            f"You should have received a copy of the {name} along with this program.",
        ]
        for family, name in (
            ("gpl", "GNU General Public License"),
            ("lgpl", "GNU Lesser General Public License"),
            ("agpl", "GNU Affero General Public License"),
        )
    },
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "This work is in the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential.",
    ],
}

# Sentences that mention a named licence without granting it.
MENTION_TEMPLATES = [
    "We compared {} with other options.",
    "Many developers prefer {}.",
    "What does {} mean for my company?",
]

# Grant template values that do not belong to any known licence family.
OTHER_TERMS = [
    "supervision",
    "the same license",
    "a custom license",
    "the Example Public License, version 2.0",
    "review",
]

# Sentences that use licence vocabulary in other contexts.
HARD_NEGATIVES = [
    "She studied at MIT and holds a pilot license.",
    "The suspect was released under strict conditions.",
    "The bar is licensed under state law to sell alcohol.",
    "The report is available to the general public, version 3 follows next year.",
    "The Apache helicopter was upgraded to version 2.0.",
    "All seats are reserved, and all passengers have rights.",
    "The House of Commons debated creative work and international attribution.",
    "You need permission to copy this file, which is free of charge.",
    "This work is governed by the terms of the contract.",
    "Licensed under the terms that the parties agreed on.",
    "License: see the file that came with this program.",
    "The domain name is public, and the source code was not distributed.",
]


def get_family_templates(family: str) -> list[str]:
    """Return all grant statements and standard passages for a licence ``family``."""
    return [
        grant.format(name)
        for name in LICENCE_NAMES[family]
        for grant in GRANT_TEMPLATES
    ] + LICENCE_PASSAGES.get(family, [])
