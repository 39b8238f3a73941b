from riskloom.llm import licenses

MIT = """MIT License

Copyright (c) 2020 A. Person

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction.

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice.
"""
NAME = "3. Neither the name of the holder nor the names of its contributors may be used to endorse or promote products.\n"

# Texts made up for the test, with well-known licence sentences.
CASES = [
    ("Some words.\nLicensed under the Apache License, Version 2.0.\nmore", ["Apache-2.0"]),
    ("no stop\nReleased under the MIT License.", ["MIT"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
    ("| Licensed under CC BY-NC 4.0. | Released under the MIT License.", ["CC-BY-NC-4.0", "MIT"]),
    (MIT, ["MIT"]),
    (BSD, ["BSD-2-Clause"]),
    (BSD + NAME, ["BSD-3-Clause"]),
    ("SPDX-License-Identifier: BSD-3-Clause\n", ["BSD-3-Clause"]),
    ("I lost my driving licence. Permission was denied.", []),
    ("Licensed*** under%%% the&&& MIT### License.$$$", ["MIT"]),
    ("", []),
    (None, []),
    ("word " * 100_000 + "end. All rights reserved.", ["all-rights-reserved"]),
]

# One sentence for each identifier, made up for the test or from well-known notices.
EXAMPLES = {
    "spdx-mit": "SPDX-License-Identifier: MIT",
    "spdx-apache-2.0": "SPDX-License-Identifier: Apache-2.0",
    "spdx-bsd-3-clause": "SPDX-License-Identifier: BSD-3-Clause",
    "spdx-bsd-2-clause": "SPDX-License-Identifier: BSD-2-Clause",
    "spdx-gpl-3.0": "SPDX-License-Identifier: GPL-3.0",
    "spdx-gpl-2.0": "SPDX-License-Identifier: GPL-2.0",
    "mit-reference": "Released under the MIT License.",
    "apache-2.0-reference": "Licensed under the Apache License, Version 2.0.",
    "agpl-3.0-reference": "Released under the GNU Affero General Public License, version 3.",
    "lgpl-reference": "Released under the GNU Lesser General Public License.",
    "gpl-3.0-reference": "Released under the GNU General Public License v3.",
    "gpl-2.0-reference": "Released under the GNU General Public License v2.",
    "bsd-reference": "Released under the BSD-style license.",
    "mpl-2.0-reference": "Released under the Mozilla Public License 2.0.",
    "cc-by-nc-4.0-reference": "Released under CC BY-NC 4.0.",
    "cc-by-sa-4.0-reference": "This dataset is released under CC BY-SA 4.0.",
    "cc-by-4.0-reference": "The text is available under Creative Commons Attribution 4.0.",
    "public-domain": "Released into the public-domain.",
    "permission-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy.",
    "permission-use-copy": "Permission to use, copy, modify, and/or distribute this software for any purpose.",
    "notice-included": "The above copyright notice and this permission notice shall be included.",
    "as-is-mit": 'The software is provided "as is" and the author disclaims all.',
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    "bsd-source": "Redistributions of source code must retain the above copyright notice.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice.",
    "bsd-name": "Neither  the  name of X may be used to endorse or promote products.",
    "bsd-as-is": 'This software is provided by the copyright holders and contributors "as is".',
    "apache-compliance": "You may not use this file except in compliance with the License.",
    "gpl-redistribute-3": "You can redistribute it and/or modify it under the terms of the GNU General Public License, version 3.",
    "gpl-redistribute-2": "You can redistribute it and/or modify it under the terms of the GNU General Public License, version 2.",
    "all-rights-reserved": "All rights-reserved.",
    "copyright-line": "Copyright (c) 2020 A. Person",
}

GPL = """This program is free software%s you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation%s either version %d of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
GPL_2, GPL_3 = GPL % (";", ";", 2), GPL % (":", ",", 3)
GPL_2_OTHER_LINES = """This program is free software; you can redistribute it and/or modify it
under the terms of the GNU General Public License as published by the Free
Software Foundation; either version 2 of the License, or (at your option)
any later version."""
BSD_3 = """Copyright (c) 2020, A. Person
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of Example Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
NOTICES = [
    (GPL_2, ["GPL-2.0"]), (GPL_2_OTHER_LINES, ["GPL-2.0"]), (GPL_3, ["GPL-3.0"]), (BSD_3, ["BSD-3-Clause", "all-rights-reserved"]),
    (MIT, ["MIT"]), (BSD, ["BSD-2-Clause"]),
    ("all rights reserved\nsome words\nReleased under the MIT license", ["all-rights-reserved", "MIT"]),
]


def test_notices_are_found_plain_and_in_comments(spark, documents):
    marks = ["", " * ", "# ", "// ", "-- ", ";; "]
    texts = [(mark, text, found) for mark in marks for text, found in NOTICES]
    docs = documents([(i, "\n".join(mark + line for line in text.split("\n"))) for i, (mark, text, _) in enumerate(texts)])
    rows = sorted(licenses.scan(docs).collect())
    wrong = [(mark, text[:40], r.licenses, found) for (mark, text, found), r in zip(texts, rows) if sorted(r.licenses) != sorted(found)]
    assert not wrong
    lines = documents([(1, "* some words\n* licensed under the MIT license"), (2, "This text is not\nlicensed under the MIT license")])
    assert [r.licenses for r in sorted(licenses.scan(lines).collect())] == [["MIT"], []]


def test_every_known_sentence_is_found(spark, documents):
    assert list(EXAMPLES) == [name for name, _ in licenses.SENTENCES]
    rows = licenses.scan(documents([*enumerate(EXAMPLES.values())])).collect()
    assert [[s.identifier for s in r.sentences] for r in sorted(rows)] == [[name] for name in EXAMPLES]


def test_licences_of_made_up_texts(spark, documents):
    docs = documents([(i, text, "en", 3) for i, (text, _) in enumerate(CASES)], ", licenses int")
    rows = {r.doc_id: r for r in licenses.scan(docs).collect()}
    assert [rows[i].licenses for i in range(len(CASES))] == [found for _, found in CASES]
    assert rows[4].unmatched == ["copyright-line"]
    assert [s.position for s in rows[0].sentences] == [1]


def test_repeated_rows_empty_table_and_no_python(spark, documents):
    assert licenses.scan(documents([(None, "x")] * 2)).count() == 2
    found = licenses.scan(documents([]))
    assert found.count() == 0
    assert "Python" not in found._jdf.queryExecution().toString()
