"""Templates for common license notices, labelled with their SPDX identifiers."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """One wording of a license notice. A match must contain every ``decisive`` phrase verbatim, or
    the full text if no phrases are given."""

    license: str
    text: str
    decisive: tuple[str, ...] = ()


# Aliases used for each license in one-line notices, in addition to its SPDX identifier.
_LICENSE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License version 3", "GNU AGPL version 3"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache Software License, Version 2.0",
    ],
    "BSD-2-Clause": ["2-clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["3-clause BSD License", "New BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-NC-ND-4.0": ["Creative Commons Attribution-NonCommercial-NoDerivatives 4.0"],
    "CC-BY-NC-SA-4.0": ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0"],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-SA-3.0": ["Creative Commons Attribution-ShareAlike 3.0"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0"],
    "CC0-1.0": ["Creative Commons Zero", "CC0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "GPL-2.0": ["GNU General Public License version 2", "GNU GPL version 2"],
    "GPL-3.0": ["GNU General Public License version 3", "GNU GPL version 3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": [
        "GNU Lesser General Public License version 2.1",
        "GNU LGPL version 2.1",
    ],
    "LGPL-3.0": ["GNU Lesser General Public License version 3", "GNU LGPL version 3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "Unlicense": ["Unlicense"],
}

# Standard notices, as published by the license stewards.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0"""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """ 3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the {name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""
_GNU_LICENSES = {
    "AGPL-3.0": "GNU Affero General Public License",
    "GPL-2.0": "GNU General Public License",
    "GPL-3.0": "GNU General Public License",
    "LGPL-2.1": "GNU Lesser General Public License",
    "LGPL-3.0": "GNU Lesser General Public License",
}


def _build_gnu_template(spdx_id: str, name: str) -> Template:
    version = spdx_id.partition("-")[2]
    text = _GNU.format(name=name, version=version)
    return Template(spdx_id, text, (name, f"version {version} of the License"))


TEMPLATES = (
    Template("MIT", _MIT, ("free of charge", "without restriction")),
    Template("ISC", _ISC, ("with or without fee", "appear in all copies")),
    Template("Apache-2.0", _APACHE, ("Apache License, Version 2.0",)),
    Template("MPL-2.0", _MOZILLA, ("Mozilla Public License, v. 2.0",)),
    Template("BSD-2-Clause", _BSD, ("with or without modification, are permitted",)),
    Template(
        "BSD-3-Clause",
        _BSD + _BSD_THIRD_CLAUSE,
        ("are permitted", "endorse or promote"),
    ),
    Template(
        "Unlicense",
        _UNLICENSE,
        ("unencumbered software released into the public domain",),
    ),
    *(_build_gnu_template(spdx_id, name) for spdx_id, name in _GNU_LICENSES.items()),
    *(
        Template(spdx_id, f"under the {name}")
        for spdx_id in _LICENSE_NAMES
        for name in _LICENSE_NAMES[spdx_id]
    ),
    *(
        Template(spdx_id, f"under {spdx_id}")
        for spdx_id in _LICENSE_NAMES
        if "-" in spdx_id
    ),
    *(
        Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _LICENSE_NAMES
    ),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)
