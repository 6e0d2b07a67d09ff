"""Templates for license detection: public license texts and the notices that refer to them.

Words in square brackets distinguish a license from similar ones and are all required for a match.
"""

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CONDITION = """
Neither the name of the copyright holder nor the names of its contributors may be used to
[endorse] or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and
fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential
damages (including, but not limited to, procurement of substitute goods or services; loss of use,
data, or profits; or business interruption) however caused and on any theory of liability, whether
in contract, strict liability, or tort (including negligence or otherwise) arising in any way out
of the use of this software, even if advised of the possibility of such damage.
"""

# Full texts of short licenses and standard headers of long ones, keyed by SPDX identifier.
_LICENSE_TEXTS = {
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
The Software is provided "as is", without warranty of any kind, express or implied, including but
not limited to the warranties of merchantability, fitness for a particular purpose and
noninfringement. In no event shall the authors or copyright holders be liable for any claim,
damages or other liability, whether in an action of contract, tort or otherwise, arising from, out
of or in connection with the Software or the use or other dealings in the Software.
""",
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice [appear]
in all copies. The software is provided "as is" and the author disclaims all warranties with regard
to this software including all implied warranties of merchantability and fitness. In no event shall
the author be liable for any special, direct, indirect, or consequential damages or any damages
whatsoever resulting from loss of use, data or profits, whether in an action of contract,
negligence or other tortious action, arising out of or in connection with the use or performance
of this software.
""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_THIRD_CONDITION + _BSD_DISCLAIMER,
    "Apache-2.0": """
Licensed under the [Apache] License, Version [2.0] (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "as is" basis, without
warranties or conditions of any kind, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
""",
    "MPL-2.0": """
This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2.0]. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
    "Unlicense": """
This is free and [unencumbered] software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as
a compiled binary, for any purpose, commercial or non-commercial, and by any means.
""",
    "all-rights-reserved": "[All rights reserved]",
}

# (name, version) of each GNU license, keyed by SPDX identifier, and their shared header.
_GNU_LICENSES = {
    "GPL-2.0": ("[GNU General] Public License", "[2]"),
    "GPL-3.0": ("[GNU General] Public License", "[3]"),
    "LGPL-2.1": ("[GNU Lesser] General Public License", "[2.1]"),
    "LGPL-3.0": ("[GNU Lesser] General Public License", "[3]"),
    "AGPL-3.0": ("[GNU Affero] General Public License", "[3]"),
}
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{} as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version.
"""

# Creative Commons licenses and the full names of their conditions.
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("3.0", "4.0")
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

# Names of the remaining licenses as they appear in one-line notices.
_LICENSE_NAMES = {
    "MIT": "the [MIT] License",
    "ISC": "the [ISC] License",
    "BSD-2-Clause": "the [BSD 2]-Clause License",
    "BSD-3-Clause": "the [BSD 3]-Clause License",
    "Apache-2.0": "the [Apache] License, Version [2].0",
    "MPL-2.0": "the [Mozilla] Public License, Version [2].0",
    "CC0-1.0": "[CC0] 1.0",
}


def standard_templates() -> list[Template]:
    """Build templates for common open source, Creative Commons and all-rights-reserved terms."""
    texts, names = list(_LICENSE_TEXTS.items()), list(_LICENSE_NAMES.items())
    for license_id, (name, version) in _GNU_LICENSES.items():
        texts.append((license_id, _GNU_HEADER.format(name, version)))
        names.append((license_id, f"the {name}, version {version}"))
    for short_name in _CC_LICENSES:
        full_name = "-".join(
            _CC_CONDITIONS[condition] for condition in short_name.split("-")
        )
        for version in _CC_VERSIONS:
            names.append((f"CC-{short_name}-{version}", f"[CC {short_name} {version}]"))
            names.append(
                (
                    f"CC-{short_name}-{version}",
                    f"a Creative Commons [{full_name} {version}]",
                )
            )
    for verb in ("Licensed", "Released"):
        texts += [(license_id, f"{verb} under {name}") for license_id, name in names]
    return [Template(license_id, text) for license_id, text in texts]
