"""Default notice templates for license scanning."""

from typing import NamedTuple


class Template(NamedTuple):
    """One variant of the notice text for `license`, which is an SPDX identifier where one exists."""

    license: str
    text: str


# Names used for each license in one-line notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-3.0": ["CC BY-SA 3.0"],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
}

# Standard license grants and file headers.
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
    "License as published by the Free Software Foundation, either version {version} of the License, or (at your "
    "option) any later version."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_GRANTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": (
        f"{_BSD_GRANT} 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ),
    "GPL-2.0": _GNU_HEADER.format(name="General Public", version=2),
    "GPL-3.0": _GNU_HEADER.format(name="General Public", version=3),
    "LGPL-3.0": _GNU_HEADER.format(name="Lesser General Public", version=3),
    "AGPL-3.0": _GNU_HEADER.format(name="Affero General Public", version=3),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

TEMPLATES = (
    *(
        Template(license, f"Licensed under {name}.")
        for license, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        Template(license, f"SPDX-License-Identifier: {license}")
        for license in _LICENSE_NAMES
    ),
    *(Template(license, text) for license, text in _GRANTS.items()),
)

# Only text near these case-insensitive keywords is scanned. Every template must contain at least one.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "redistribut",
    "distributed under",
    "released under",
    "public domain",
)

# Maps synonyms and spelling variants to the canonical form used in the templates.
EQUIVALENTS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "sublicence": "sublicense",
}
