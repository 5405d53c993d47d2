"""Training data for the license scanner: license names, standard notice sentences and hard negatives."""

# This notice also appears above open licenses, in which case the open license takes precedence.
RIGHTS_RESERVED_NOTICE = "All rights reserved"

# Templates for each license family: its common names and sentences from its standard notice.
NAMES = {
    "MIT": [
        "MIT License",
        "MIT Licence",
        "Expat License",
        "SPDX-License-Identifier: MIT",
    ],
    "Apache": [
        "Apache License, Version 2.0",
        "Apache License",
        "Apache Software License",
        "Apache-2.0",
    ],
    "BSD": [
        "BSD License",
        "BSD 3-Clause License",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "BSD-style license",
    ],
    "ISC": ["ISC License", "SPDX-License-Identifier: ISC"],
    "GPL": [
        "GNU General Public License",
        "GNU GPL",
        "GPL License",
        "GPL-2.0",
        "GPL-3.0",
    ],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL-2.1",
        "LGPL-3.0",
    ],
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0"],
    "MPL": ["Mozilla Public License", "MPL-2.0"],
    "EPL": ["Eclipse Public License", "EPL-2.0"],
    "CC-BY": [
        f"{name} {suffix}"
        for name in ("Creative Commons Attribution", "CC BY")
        for suffix in ("License", "2.0", "2.5", "3.0", "4.0")
    ],
    "CC-BY-SA": ["Creative Commons Attribution-ShareAlike", "CC BY-SA"],
    "CC-BY-NC": [
        "Creative Commons Attribution-NonCommercial",
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
    ],
    "CC-BY-ND": ["Creative Commons Attribution-NoDerivatives", "CC BY-ND"],
    "Public-Domain": [
        "CC0 1.0",
        "Creative Commons Zero",
        "Public Domain Dedication",
        "The Unlicense",
    ],
    "Proprietary": ["Proprietary License"],
}
SENTENCES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "this permission notice shall be included in all copies or substantial portions of the Software",
    ],
    "Apache": [
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
    ],
    "GPL": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License"
    ],
    "LGPL": [
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"
    ],
    "AGPL": [
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    "CC-BY": ["licensed under CC BY."],
    "Public-Domain": [
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
        "This work is in the public domain",
    ],
    "Proprietary": [
        RIGHTS_RESERVED_NOTICE,
        "Proprietary and confidential",
        "No part of this publication may be reproduced without prior written permission",
    ],
}

# Format strings for license grants, and version suffixes that may follow the license name.
GRANTS = [
    "{}",
    "License: {}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under a {}",
    "This file is distributed under the terms of the {}",
    "Text is available under the {}; additional terms may apply",
    "Use of this work is governed by the {}; you may not use it otherwise",
]
DUAL_GRANTS = [
    "Dual licensed under the {} and the {}",
    "Licensed under either the {} or the {}",
    "{} OR {}",
]
VERSIONS = ["", "", " 3.0", " 4.0", ", version 2", ", version 3 or later"]

# Statements that grant a license unless the first placeholder is filled with a negation from DENIALS.
STATEMENTS = [
    "It is {} licensed under the {}",
    "The code was {} released under the {}",
    "These files are {} distributed under the terms of the {}",
    "The data is {} available under {}",
    "Images are {} covered by the {}",
]
DENIALS = ["not", "not", "never", "no longer"]

# Examples of the unknown class: licenses outside the families above, and ordinary sentences with license vocabulary.
OTHER_NAMES = [
    "Artistic License",
    "Boost Software License",
    "European Union Public License",
    "GNU Free Documentation License",
    "Open Font License",
    "zlib License",
    "same terms as the rest of the site",
]
HARD_NEGATIVES = [
    "She studied at MIT before she got her driving license",
    "The Apache web server was released to the general public",
    "He was released under the terms of the treaty",
    "All seats are reserved, and the rights of members are listed below",
    "The gnu is a lesser known animal of the plains",
    "A creative use of the commons is in the public interest",
    "The eclipse was seen by the public from a private domain",
    "Permission to copy the source was granted free of charge",
    "While he taught at MIT license fees for software went up",
    "Put the board in cc by 4 o'clock, and send the cc by mail",
]
