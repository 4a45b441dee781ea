import math
import re
import textwrap
from collections import Counter

import pytest

from tidewater.llm.licenses import HEADERS, NOTICES, find_licenses, match_notices, notice_templates

FILES = [
    ("LICENSE", NOTICES["MIT"]),
    ("a.py", "code"),
    ("lib/COPYING.txt", "Some project\n\n  licensed under the Apache License, version 2.0\nmore"),
    ("lib/deep/er/b.c", "int x; // license plate"),
    ("lib/deep/c.c", "/* " + NOTICES["GPL-3.0-only"] + " */\nint y;"),
    ("lib/deep/license.md", "all rights reserved, copyright nobody"),
    ("library/d.c", None),
    (None, NOTICES["MIT"]),
    ("library/d.c", ""),
]


def found(spark, files):
    frame = spark.createDataFrame([(*f, "x") for f in files], "path string, text string, license string")
    return {r.path: r for r in find_licenses(frame).collect()}


def test_own_notice_then_nearest_folder(spark):
    result = found(spark, FILES)
    assert {k: (r.license, r.declared_in) for k, r in result.items()} == {
        "LICENSE": ("MIT", "LICENSE"),
        "a.py": ("MIT", "LICENSE"),
        "lib/COPYING.txt": ("Apache-2.0", "lib/COPYING.txt"),
        "lib/deep/er/b.c": ("Apache-2.0", "lib/COPYING.txt"),
        "lib/deep/c.c": ("GPL-3.0-only", "lib/deep/c.c"),
        "lib/deep/license.md": ("Apache-2.0", "lib/COPYING.txt"),
        "library/d.c": ("MIT", "LICENSE"),
        None: (None, None),
    }
    assert result["LICENSE"].similarity == pytest.approx(1)


def test_absolute_paths_and_no_licence_at_all(spark):
    result = found(spark, [("/src/a.c", "x"), ("/src/LICENCE", NOTICES["BSD-3-Clause"]), ("/other/b.c", "y")])
    assert (result["/src/a.c"].license, result["/other/b.c"].license) == ("BSD-3-Clause", None)


def test_every_notice_is_most_like_itself(spark):
    result = found(spark, [(name, f"x\n{text}") for name, text in NOTICES.items()])
    assert all(r.license == path for path, r in result.items())


def test_empty_table(spark):
    assert found(spark, []) == {}


def test_wrapped_headers_tags_and_licence_texts(spark):
    comment = lambda name: "/*\n * Copyright (C) 2020 Some One\n *\n" + textwrap.indent(textwrap.fill(HEADERS[name], 70), " * ") + "\n *\n */\nint x;"
    files = [(f"{name}.c", comment(name)) for name in HEADERS]
    files += [("tag.py", "# SPDX-License-Identifier: MIT\ncode"), ("both.c", "// SPDX-License-Identifier: (ISC OR MIT)\n" + comment("MPL-2.0"))]
    files += [("two.txt", "Licensed under the GNU General Public License, version 2"), ("old/LICENSE", f"Copyright (c) Me\r\n\r\n{HEADERS['MIT']}")]
    result = {path: r.license for path, r in found(spark, files).items()}
    assert result == {f"{name}.c": name for name in HEADERS} | {"tag.py": "MIT", "both.c": "ISC", "two.txt": "GPL-2.0-only", "old/LICENSE": "MIT"}


def test_similarity_equals_cosines_by_hand(spark):
    templates = [(r.license, r.text) for r in notice_templates(spark).collect()]
    terms = lambda text: Counter(re.findall(r"[^\W_]+(?:\.[0-9]+)*", text.lower()))
    seen = Counter(term for _, text in templates for term in terms(text))
    idf = lambda term: math.log((1 + len(templates)) / (1 + seen[term])) + 1

    def cosine(a, b):
        a, b = ({term: n * idf(term) for term, n in terms(x).items()} for x in (a, b))
        return sum(w * b.get(term, 0) for term, w in a.items()) / math.hypot(*a.values()) / math.hypot(*b.values())

    lines = [" ".join(text.split()[k::2] + ["license", f"word{k}"]) for _, text in templates for k in range(2)]
    lines += [text.replace("License", "license of ours") for _, text in templates]
    files = spark.createDataFrame([(str(k), line) for k, line in enumerate(lines)], "path string, text string")
    result = {r.path: (r.license, pytest.approx(r.similarity)) for r in match_notices(files, notice_templates(spark)).collect()}
    best = {str(k): min((-round(cosine(line, text), 9), name) for name, text in templates) for k, line in enumerate(lines)}
    assert result == {k: (name, -score) for k, (score, name) in best.items() if -score >= 0.6}
