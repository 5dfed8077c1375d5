"""How authors name a licence, and the ways in which they put a work under it.

The full texts stand in ``license_texts``, one file per licence.
"""

from __future__ import annotations

# What a licence is called in running text.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU General Public License v3",
                "GNU GPL v3", "GNU GPLv3", "GPL v3", "GPLv3", "GPL-3.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU General Public License v2",
                "GNU GPL v2", "GNU GPLv2", "GPL v2", "GPLv2", "GPL-2.0"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0",
                 "GNU LGPL v3", "LGPL v3", "LGPLv3", "LGPL-3.0"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1",
                 "GNU LGPL v2.1", "LGPL v2.1", "LGPLv2.1", "LGPL-2.1"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0",
                 "GNU AGPL v3", "AGPL v3", "AGPLv3", "AGPL-3.0"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "BSD License", "BSD-3-Clause"],
    "ISC": ["ISC License", "ISC"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0"],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International License", "CC BY-ND 4.0"],
    "CC-BY-NC-SA-4.0": ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "CC BY-NC-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License", "CC BY-NC-ND 4.0"],
    "CC0-1.0": ["Creative Commons Zero v1.0 Universal", "CC0 1.0 Universal", "CC0 1.0"],
}

# Short wordings, for any name.
OPENINGS = [
    "License: {}",
    "Licensed under {}",
    "Licensed under the {}",
    "Licensed under the terms of the {}",
    "Released under the {}",
    "Distributed under the {}",
    "Available under the {}",
    "This work is licensed under a {}",
    "This project is licensed under the {}",
    "This project is licensed under the terms of the {}",
    "This project is licensed under the {} - see the LICENSE file for details",
    "This software is released under the {}",
]

# The identifier line of source files; the GNU licences add "only" or "or-later".
IDENTIFIER = "SPDX-License-Identifier: {}"
IDENTIFIER_ENDINGS = ["", "-only", "-or-later"]

_GNU = ("This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as published "
        "by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
_GNU_ONLY = ("This {work} is free software; you can redistribute it and/or modify it under the terms of the {name} "
             "version {version} as published by the Free Software Foundation.")
_GNU_NAMES = {
    "GPL-3.0": ("GNU General Public License", "3"), "GPL-2.0": ("GNU General Public License", "2"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"), "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

# Headers of source files that aren't part of the licence's own text.
HEADERS = [(license, header.format(work=work, name=name, version=version))
           for license, (name, version) in _GNU_NAMES.items() for header in (_GNU, _GNU_ONLY) for work in ("program", "library")]
HEADERS += [
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file "
            "or at https://opensource.org/licenses/MIT."),
]
