"""Templates of common licences: full texts, standard headers and short notices, each version apart.

The full texts lie in ``licence_texts``, one file for each licence.
"""

from __future__ import annotations

from pathlib import Path

_URL = "If not, see <https://www.gnu.org/licenses/>."
_ADDRESS = "if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."
_GNU = {
    "GPL": ("General Public License", "program", ("1", "2", "3")),
    "LGPL": ("Lesser General Public License", "library", ("2.1", "3")),
    "AGPL": ("Affero General Public License", "program", ("3",)),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu_notices(name: str, work: str, version: str) -> list[str]:
    """Short notices and the headers of source files, for one version of a GNU licence."""
    terms = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation"
    no_warranty = (
        f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
        f"of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. "
        f"You should have received a copy of the GNU {name} along with this {work}."
    )
    later = f"{terms}, either version {version} of the License, or (at your option) any later version."
    only = f"{terms}, version {version} of the License."
    short = [f"This work is licensed under the GNU {name}, version {version}.", f"Licensed under the GNU {name} v{version}."]
    return short + [later, only] + [f"{grant} {no_warranty} {where}" for grant in (later, only) for where in (_URL, _ADDRESS)]


def _short_notices() -> dict[str, list[str]]:
    notices = {
        "Apache-2.0": [
            "Licensed under the Apache License, Version 2.0.",
            "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
            "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed "
            "to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF "
            "ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
        ],
        "Apache-1.1": ["Licensed under the Apache License, Version 1.1.", "Licensed under the Apache Software License, Version 1.1."],
        "MIT": [
            "Released under the MIT License.",
            "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
            "is furnished to do so, subject to the following conditions:",
        ],
        "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
        "BSD-3-Clause": ["Licensed under the BSD 3-Clause License."],
        "ISC": ["Licensed under the ISC License."],
        "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
        "CC0-1.0": [
            "Licensed under CC0 1.0.",
            "This work is licensed under a Creative Commons CC0 1.0 Universal License.",
            "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        ],
    }
    for version in ("1.1", "2.0"):
        notices[f"MPL-{version}"] = [f"This Source Code Form is subject to the terms of the Mozilla Public License, v. {version}."]
        notices[f"MPL-{version}"].append(f"Licensed under the Mozilla Public License, version {version}.")
    notices["MPL-2.0"].append(
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    )
    for short, (name, work, versions) in _GNU.items():
        for version in versions:
            licence = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            notices[licence] = _gnu_notices(name, work, version)
    for short, name in _CREATIVE_COMMONS.items():
        for version, kind in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            notices[f"CC-{short}-{version}"] = [
                f"Licensed under CC {short} {version}.", f"This work is licensed under a Creative Commons {name} {version} {kind} License.",
            ]
    return notices


def load_templates() -> dict[str, list[str]]:
    """All templates by licence."""
    templates = _short_notices()
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        templates.setdefault(path.stem, []).append(path.read_text(encoding="utf-8"))
    return templates
