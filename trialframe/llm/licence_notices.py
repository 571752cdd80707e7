"""What licences look like in files: short notices, titles, standard headers and full texts.

Full texts are in ``licence_texts``, one file per licence. Creative Commons licences other than CC0 are known
by their notices and titles only.
"""

from __future__ import annotations

from importlib.resources import files

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
as published by the Free Software Foundation, {version}. This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
GNU {name} for more details. You should have received a copy of the GNU {name} along with this program. {address}"""
_GNU_ADDRESSES = ("If not, see <https://www.gnu.org/licenses/>.",
                  "If not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.")


def _gnu(name: str, short: str, version: str, date: str) -> list[str]:
    versions = f"either version {version} of the License, or (at your option) any later version", f"version {version} of the License"
    return [
        f"This work is licensed under the GNU {name}, version {version}.", f"Licensed under the GNU {name} v{version}.",
        f"GNU {name} version {version}", f"GNU {name} version {version} or later", f"GNU {name} Version {version}, {date}",
        f"Licensed under the {short}v{version}.", f"Licensed under the {short} version {version}.",
        *(_GNU_HEADER.format(name=name, version=v, address=a) for v in versions for a in _GNU_ADDRESSES)]


def _creative_commons(short: str, name: str, version: str) -> list[str]:
    return [f"Licensed under CC {short} {version}.", f"Creative Commons {name} {version} International",
            f"This work is licensed under a Creative Commons {name} {version} International License.",
            f"Creative Commons {name} {version} International Public License"]


_GPL, _LESSER, _AFFERO = "General Public License", "Lesser General Public License", "Affero General Public License"
_SHORT = {
    "AGPL-3.0": _gnu(_AFFERO, "AGPL", "3", "19 November 2007"),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License.", "Apache License 2.0", "Apache License Version 2.0, January 2004",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
        License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable
        law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES
        OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
        """Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file
        distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to You
        under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License."""],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", "BSD 2-Clause License"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "BSD 3-Clause License",
                     "Use of this source code is governed by a BSD-style license.",
                     "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "BSL-1.0": ["Boost Software License - Version 1.0", "Distributed under the Boost Software License, Version 1.0."],
    "CC-BY-4.0": _creative_commons("BY", "Attribution", "4.0"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial", "4.0"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike", "4.0"),
    "CC0-1.0": ["CC0 1.0 Universal", "Licensed under CC0 1.0."],
    "GPL": ["This work is licensed under the GNU General Public License.", "GNU General Public License", "Licensed under the GPL."],
    "GPL-2.0": _gnu(_GPL, "GPL", "2", "June 1991"),
    "GPL-3.0": _gnu(_GPL, "GPL", "3", "29 June 2007"),
    "ISC": ["ISC License", "Licensed under the ISC License."],
    "LGPL-2.1": _gnu(_LESSER, "LGPL", "2.1", "February 1999"),
    "LGPL-3.0": _gnu(_LESSER, "LGPL", "3", "29 June 2007"),
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "MIT License", "The MIT License (MIT)"],
    "MPL-1.1": ["Mozilla Public License Version 1.1", "This file is subject to the terms of the Mozilla Public License, version 1.1."],
    "MPL-2.0": [
        "This file is subject to the terms of the Mozilla Public License, version 2.0.", "Mozilla Public License Version 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""],
}


def _texts() -> dict[str, str]:
    folder = files("trialframe.llm") / "licence_texts"
    texts = {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in folder.iterdir() if file.name.endswith(".txt")}
    # The Affero licence is the GPL under its own name, but for one section.
    affero = texts["GPL-3.0"].replace("GNU General Public", "GNU Affero General Public").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    return texts | {"AGPL-3.0": affero}


def common_notices() -> dict[str, list[str]]:
    """By licence, the notices, titles, headers and full text that show it."""
    texts = _texts()
    return {name: [*_SHORT.get(name, []), *([texts[name]] if name in texts else [])] for name in sorted(_SHORT.keys() | texts.keys())}
