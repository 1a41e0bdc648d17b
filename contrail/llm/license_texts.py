"""Known licence texts and short notices, and spellings that count as equal."""

from pathlib import Path

MIT = """MIT License

Copyright (c) <year> <copyright holders>

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

ISC = """ISC License

Copyright <year> <owner>

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

ZLIB = """zlib License

Copyright (C) <year> <owner>

This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an acknowledgment in the product documentation would be
appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution."""

APACHE_NOTICE = """Copyright <year> <owner>

Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License."""

BSD_2 = """Copyright (c) <year> <owner>. All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_3 = BSD_2.replace("THIS SOFTWARE IS PROVIDED", """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific prior written
permission.

THIS SOFTWARE IS PROVIDED""")


def _titled(text: str, *titles: str) -> list[str]:
    """``text`` by itself and under each title."""
    return [text, *(f"{title}\n\n{text}" for title in titles)]


def _stored(name: str) -> list[str]:
    """A long licence text, with and without the advice on its use that follows the terms."""
    text = (Path(__file__).parent / "license_files" / f"{name}.txt").read_text("utf-8")
    terms, end, advice = text.partition("END OF TERMS AND CONDITIONS")
    return [text, terms + end, terms] if advice else [text]


#: Known texts by SPDX identifier: full texts first, then one-line notices.
LICENSES = {
    "Apache-2.0": [
        *_stored("Apache-2.0"),
        APACHE_NOTICE,
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD-2-Clause": [*_titled(BSD_2, "BSD 2-Clause License", "The BSD 2-Clause License"),
                     "SPDX-License-Identifier: BSD-2-Clause"],
    "BSD-3-Clause": [*_titled(BSD_3, "BSD 3-Clause License", "The BSD 3-Clause License"),
                     "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "CC0-1.0": [*_stored("CC0-1.0"), "SPDX-License-Identifier: CC0-1.0"],
    "GPL-2.0-only": [*_stored("GPL-2.0-only"), "SPDX-License-Identifier: GPL-2.0-only"],
    "GPL-3.0-only": [
        *_stored("GPL-3.0-only"),
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-only",
    ],
    "ISC": [*_titled(ISC.partition("\n")[2], "ISC License", "The ISC License"), "Released under the ISC License.",
            "SPDX-License-Identifier: ISC"],
    "LGPL-2.1-only": [*_stored("LGPL-2.1-only"), "SPDX-License-Identifier: LGPL-2.1-only"],
    "LGPL-3.0-only": [*_stored("LGPL-3.0-only"), "SPDX-License-Identifier: LGPL-3.0-only"],
    "MIT": [*_titled(MIT.partition("\n")[2], "MIT License", "The MIT License", "The MIT License (MIT)"),
            "Released under the MIT License.", "SPDX-License-Identifier: MIT"],
    "MPL-2.0": [*_stored("MPL-2.0"), "SPDX-License-Identifier: MPL-2.0"],
    "Zlib": [*_titled(ZLIB.partition("\n")[2], "zlib License"), "SPDX-License-Identifier: Zlib"],
}

#: Spellings that licence matching treats as the same word, in canonical form.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfil ": "fulfill ",
    "https": "http",
    "labour": "labor",
    "licence": "license",
    "merchantibility": "merchantability",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "per cent": "percent",
    "sub license": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}
