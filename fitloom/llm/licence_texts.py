"""Published texts and notices of common licences, keyed by SPDX identifier."""

from __future__ import annotations

from itertools import product

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

{0} Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

{1} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

{2}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.

3. This notice may not be removed or altered from any source distribution."""

# Precomputed ``licences.make_catalogue`` output for long licences. The first entry is the full text; a second omits
# the appendix after "END OF TERMS AND CONDITIONS". Regenerate these if the canonical form changes.
LONG_LICENCE_DIGESTS = {
    "Apache-2.0": [
        (
            "apacheli",
            8259,
            "c249941b06054cde03559b466f11d549bab249a0c87a2b346207d124c777e3e2",
        ),
        (
            "apacheli",
            7422,
            "03dd97feab9da84cd7bb5872f84e9d336808ca8381ed45d1a4824c50321799fa",
        ),
    ],
    "CC0-1.0": [
        (
            "creative",
            5598,
            "bece49e130b8f4a0c3994964953d7498c04549c40880d84061ec1910fe285b66",
        )
    ],
    "GFDL-1.2": [
        (
            "gnufreed",
            16006,
            "750c4408d65469ecee6614dfb47daa4c50df1d631d9d5c848a147aecf46ab283",
        )
    ],
    "GFDL-1.3": [
        (
            "gnufreed",
            17999,
            "6dd2ab1bdef87d811c5bcc3845844519ab3f34b99acbeefa8dfac12ce59b59e7",
        )
    ],
    "GPL-1.0": [
        (
            "gnugener",
            9581,
            "8933aa783b7ad0b23487c9155385cd023a1b37430694cf2f72007e55178e7c3c",
        ),
        (
            "gnugener",
            7703,
            "84bdd29a175820f7ed11eef1f482debd3d755c8bc4c0d24d076f71202d9f55c6",
        ),
    ],
    "GPL-2.0": [
        (
            "gnugener",
            14025,
            "73496f675aa25ccdd4bd7fc9d994ad7230f8589b64251c66c20f535aea3ca771",
        ),
        (
            "gnugener",
            11908,
            "93ce6019deafa9cdc65541d18269aa9bb0f056167ab94661d1615a44175f349a",
        ),
    ],
    "GPL-3.0": [
        (
            "gnugener",
            27461,
            "f9c61ad91dfd5f9de0bea599987cff4532d3249303aaafd52e18ec9f5ade7e55",
        ),
        (
            "gnugener",
            25506,
            "c1d067b53d69eaa30ccf9deeedb3c125ab553b89e75fef038c50f8c8161f25f5",
        ),
    ],
    "LGPL-2.0": [
        (
            "gnulibra",
            19803,
            "8e52fd635d8af047eda69575c171fb92d831deef8b164886fc4002131d72b466",
        ),
        (
            "gnulibra",
            18299,
            "6ec5456c4f62bb82f4c7d93d7db0c35c9d91b2c9918e50b60b5295bd049ad841",
        ),
    ],
    "LGPL-2.1": [
        (
            "gnulesse",
            20653,
            "bfc1d4ef4afa2d8284bd230452de71a91be5712772b3f905f855927f8575e4ef",
        ),
        (
            "gnulesse",
            19151,
            "f1e07a52972a98ff8fa8948bb90aff69b0c673f244111c60bce2607d72576c91",
        ),
    ],
    "LGPL-3.0": [
        (
            "gnulesse",
            5682,
            "4e82ee30a3c1ee514f6ba8c8623c30128dfec70d25057cf3dfdfc6fe295a777f",
        )
    ],
    "MPL-1.1": [
        (
            "mozillap",
            18404,
            "a0c989bc3bccb450bbd96fe160819eb542c9bce0943ff98c00c7b3aa5fe3bc2b",
        )
    ],
    "MPL-2.0": [
        (
            "mozillap",
            11773,
            "87aca660cce9416ef0eed2e9fde6a278e26375b72d1577b3e48ec64c9c21fcd8",
        )
    ],
}

# GNU licence names and versions, keyed by abbreviation.
GNU_LICENCES = {
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
}

# Creative Commons licence names keyed by abbreviation, and their commonly used versions.
CREATIVE_COMMONS_LICENCES = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
CREATIVE_COMMONS_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# One-line notices follow the template "<subject> <verb> under <licence name>".
NOTICE_SUBJECTS = ["", "This project is", "This software is", "This work is"]
NOTICE_VERBS = ["available", "distributed", "licensed", "released"]


def known_licences() -> list[tuple[str, str]]:
    """Return (identifier, text) pairs for full short licences, standard headers and one-line notices."""
    return [
        *_licence_texts(),
        *_licence_notices(),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ]


def _licence_texts() -> list[tuple[str, str]]:
    bodies = [
        ("MIT", MIT),
        ("ISC", ISC.format(condition=ISC_CONDITION)),
        ("0BSD", ISC.format(condition="")),
    ]
    bodies.append(("Zlib", ZLIB))
    for bullet1, bullet2, bullet3 in ("123", "***"):
        bodies.append(("BSD-2-Clause", BSD.format(bullet1, bullet2, "")))
        bodies.append(
            (
                "BSD-3-Clause",
                BSD.format(bullet1, bullet2, f"{bullet3} {BSD_THIRD_CLAUSE}"),
            )
        )
    titles = ["", "{0} License", "The {0} License", "The {0} License ({0})"]
    texts = [
        (name, f"{title.format(name)}\n{body}")
        for (name, body), title in product(bodies, titles)
    ]
    texts += [
        ("Apache-2.0", APACHE_HEADER),
        ("Apache-2.0", APACHE_HEADER.split("\n\n")[0]),
    ]
    texts += [("MPL-2.0", MOZILLA_HEADER)]
    for abbr, (name, versions) in GNU_LICENCES.items():
        texts += [
            (
                f"{abbr}-{version}-or-later",
                GNU_HEADER.format(name=name, version=version),
            )
            for version in versions
        ]
    return texts


def _licence_notices() -> list[tuple[str, str]]:
    aliases = {
        name: []
        for name in (
            "0BSD",
            "BSD-2-Clause",
            "BSD-3-Clause",
            "CC0-1.0",
            "ISC",
            "MIT",
            "Unlicense",
        )
    }
    aliases["Apache-2.0"] = ["Apache License 2.0", "Apache License, Version 2.0"]
    aliases["MPL-2.0"] = [
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
    ]
    for abbr, (name, versions) in GNU_LICENCES.items():
        for version, scope in product(versions, ["", "-only", "-or-later"]):
            variants = [
                f"{base_name} v{version}{scope}"
                for base_name in (name, abbr, f"GNU {abbr}")
            ]
            aliases[f"{abbr}-{version}{scope}"] = variants
    for (abbr, name), (version, scope) in product(
        CREATIVE_COMMONS_LICENCES.items(), CREATIVE_COMMONS_VERSIONS.items()
    ):
        aliases[f"CC-{abbr}-{version}"] = [
            f"Creative Commons {name} {version} {suffix}" for suffix in ("", scope)
        ]

    notices = []
    for identifier, variants in aliases.items():
        notices.append((identifier, f"SPDX-License-Identifier: {identifier}"))
        for subject, verb, name in product(
            NOTICE_SUBJECTS, NOTICE_VERBS, [identifier, *variants]
        ):
            phrases = [name, f"the {name}", f"the {name} License", f"a {name} License"]
            notices += [
                (identifier, f"{subject} {verb} under {phrase}") for phrase in phrases
            ]
    return notices
