"""Wording of common licenses, as templates.

Words in square brackets are optional, and ``<n>`` stands for up to n words of
any kind.  Case and everything but letters and digits are ignored.
"""

from __future__ import annotations

#: Names of licenses: label, wording.
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]

#: Grants and license texts: label, wording.
GRANTS = [
    ("mit", "licensed under [the terms of] the MIT license"),
    ("mit", "released under [the terms of] the MIT license"),
    ("mit", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice [(including the next paragraph)]
        shall be included in all copies or substantial portions of the Software.
        [THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
        TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
        <12> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
        ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.]"""),
    ("apache", "licensed under [the terms of] the Apache license [version 2.0]"),
    ("apache", """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use <4> except in compliance with
        the License. You may obtain a copy of the License at [http://www.apache.org/licenses/LICENSE-2.0]
        [https://www.apache.org/licenses/LICENSE-2.0] Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF
        ANY KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License."""),
    ("gpl", "licensed under [the terms of] the GNU [lesser] [affero] general public license [version <2>]"),
    ("gpl", """
        is free software[:] you can redistribute it and/or modify it under the terms of the GNU [Lesser] [Affero]
        General Public License as published by the Free Software Foundation[, either] version <2> of the License
        [, or (at your option) any later version]"""),
    ("bsd-2-clause", """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: [1.] Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer. [2.] Redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY <12> "AS IS" AND ANY EXPRESS OR IMPLIED
        WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
        PARTICULAR PURPOSE ARE DISCLAIMED."""),
    ("bsd-3-clause", """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: [1.] Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer. [2.] Redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. [3.] Neither the name of <12> nor the names of its contributors may
        be used to endorse or promote products derived from this software without specific prior written permission."""),
    ("isc", """
        Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("creative-commons", "licensed under [a] [the] [Creative Commons] CC BY[-NC][-SA][-ND] <2>"),
]
