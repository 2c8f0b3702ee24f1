from shelfscope.llm import licenses

HEADER = ("# This {} is free software; you can redistribute it and/or modify it\n# under the terms of the GNU {}General Public "
          "License as published by\n# the Free Software Foundation; either version {} of the License, or\n# (at your option) any later version.")


def test_standard_headers_and_license_texts_name_their_version(spark):
    rows = [(HEADER.format("program", "", "2"), "gpl-2"), (HEADER.format("program", "", "3"), "gpl-3"),
            (HEADER.format("library", "Lesser ", "2.1"), "lgpl-2.1"), (HEADER.format("program", "Affero ", "3"), "agpl-3"),
            (HEADER.format("program", "", "2").replace("either ", ""), "gpl-2"), (HEADER.format("program", "", "9"), ""),
            ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nCopyright © 2007 Free Software Foundation, Inc. <https://fsf.org/>", "gpl-3"),
            ("GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nCopyright (C) 1989, 1991 Free Software Foundation, Inc.,", "gpl-2")]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scanned(docs).collect()} == {i: label for i, (_, label) in enumerate(rows)}
