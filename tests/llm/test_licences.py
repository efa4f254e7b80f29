from gatehouse.llm.licences import NOTICES, licence_texts, scan_licences
from pyspark.sql import functions as F
from tests.llm.support import clashing


def test_notices_and_the_nearest_licence_file(spark):
    rows = [
        (0, "a/LICENSE", "Some words.\nReleased under the MIT License.\n"),
        (1, "a/b/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
        (2, "a/x.py", "code"), (3, "a/b/c/d/y.py", None), (4, "a/z.py", "Licensed under CC BY-NC 4.0."),
        (5, "other/x.py", "the license of the king and the public were in the hall"), (6, None, "text"), (7, "top.txt", ""),
        (8, "a/x.py", "code"), (None, "a/b/w.py", "word " * 50_000),
        (9, "a/e/LICENSE", "nothing to see"), (10, "a/e/x.py", "code"),
    ]
    files = clashing(spark.createDataFrame(rows, "doc_id long, path string, text string"))
    found = {r.doc_id: (r.licence, r.origin, r.declared_in) for r in scan_licences(files).collect()}
    assert found == {
        0: ("MIT", "notice", "a/LICENSE"), 1: ("GPL-3.0", "notice", "a/b/COPYING.txt"),
        2: ("MIT", "inherited", "a/LICENSE"), 3: ("GPL-3.0", "inherited", "a/b/COPYING.txt"),
        4: ("CC-BY-NC-4.0", "notice", "a/z.py"), 5: (None, None, None), 6: (None, None, None), 7: (None, None, None),
        8: ("MIT", "inherited", "a/LICENSE"), None: ("GPL-3.0", "inherited", "a/b/COPYING.txt"),
        9: ("MIT", "inherited", "a/LICENSE"), 10: ("MIT", "inherited", "a/LICENSE"),
    }
    assert scan_licences(files.limit(0)).count() == 0


def test_each_notice_is_closest_to_itself(spark):
    names = list(NOTICES)
    files = spark.createDataFrame([(i, f"{i}/x", NOTICES[name].upper()) for i, name in enumerate(names)],
                                  "doc_id long, path string, text string")
    found = scan_licences(files).orderBy(F.col("doc_id")).collect()
    assert [r.licence for r in found] == names


def test_licence_texts_and_headers_over_several_lines(spark):
    texts = licence_texts()
    header = (" * This program is free software: you can redistribute it and/or modify\n"
              " * it under the terms of the GNU General Public License as published by\n"
              " * the Free Software Foundation, either version {} of the License, or\n"
              " * (at your option) any later version.\n */\nint main(void) {{ return 0; }}\n")
    wide = "the work of the king is under the version of this and that public " * 40
    rows = [(name, f"{name}/LICENSE", "Copyright (c) 2020 Someone\n\n" + text) for name, text in texts.items()]
    rows += [("GPL-2.0", "a.c", header.format(2)), ("GPL-3.0", "b.c", header.format(3)),
             ("BSD-3-Clause", "c.c", "/*\n * " + texts["BSD-3-Clause"].replace("\n", "\n * ") + "*/\ncode"),
             ("GPL-3.0", "d.txt", wide + NOTICES["GPL-3.0"] + " " + wide), (None, "e/LICENSE", wide)]
    files = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                                  "doc_id long, expected string, path string, text string")
    found = {r.doc_id: r.licence for r in scan_licences(files).collect()}
    assert found == {i: row[0] for i, row in enumerate(rows)}
