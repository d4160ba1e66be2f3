"""Reference texts used to train the licence classifier and to confirm its predictions."""

# Standard notices, identifiers and well-known sentences for each licence family.
TEMPLATES = {
    "mit": (
        "Released under the MIT License",
        "This project is licensed under the terms of the MIT license",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "Distributed under the Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
    ),
    "bsd": (
        "Distributed under the BSD 3-Clause License",
        "Released under the BSD License",
        "Use of this source code is governed by a BSD-style license",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "gpl": (
        "Licensed under the GNU General Public License",
        "Released under the GNU GPL, version 2 or version 3",
        "Distributed under the GPLv3 license",
        "SPDX-License-Identifier: GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License",
        "Released under the GNU LGPL, version 2.1 or version 3",
        "SPDX-License-Identifier: LGPL-3.0",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    "agpl": (
        "Licensed under the GNU Affero General Public License",
        "Released under the GNU AGPL, version 3",
        "SPDX-License-Identifier: AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ),
    "mpl": (
        "Licensed under the Mozilla Public License 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "https://creativecommons.org/licenses/by/4.0",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
        "https://creativecommons.org/licenses/by-sa/4.0",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under CC BY-NC-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Available under a Creative Commons Attribution-NonCommercial-ShareAlike License",
        "Available under a Creative Commons Attribution-NonCommercial-NoDerivatives License",
        "https://creativecommons.org/licenses/by-nc/4.0",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "https://creativecommons.org/licenses/by-nd/4.0",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
        "Released under CC0 1.0 Universal",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "proprietary": (
        "All rights reserved",
        "Proprietary and confidential. Unauthorized copying is strictly prohibited",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
    ),
}

# Sentences that share vocabulary with the templates but grant none of the licences above.
HARD_NEGATIVES = (
    "You need a valid driving license to rent a car",
    "She studied at MIT and was released from her contract",
    "The Apache web server, version 2.4, is running",
    "The museum is open to the general public free of charge",
    "All seats are reserved and all rights of way are marked",
    "This work is licensed under the terms of the Eclipse Public License",
    "Licensed under the Artistic License, Version 2.0",
    "Released under the ISC License",
    "Distributed under the Boost Software License, Version 1.0",
    "SPDX-License-Identifier: Zlib",
    "The premises are licensed under the laws of the state",
    "A GNU program that runs on BSD and in Mozilla Firefox",
    "The public can register a domain for creative work",
    "Copyright is the subject of this publication",
    "See the LICENSE file for details",
)

# Phrases that can appear alongside a notice from any licence family.
NEUTRAL_PHRASES = (
    "This work is licensed",
    "This software is released",
    "The text is available",
    "License, version 2.0",
    "License, version 3",
    "or any later version",
    "see the LICENSE file for details",
    "Copyright the authors",
)

# Words that carry no licence signal, as unigrams or paired with each other in bigrams.
STOP_WORDS = frozenset(
    "a an and any are as at be by can for from her in into is it may no not of on one or she that the this to was "
    "with you".split()
)
