"""License scans on the opening words of real licenses."""

from pathlib import Path
from random import Random

import pytest

from salescope.llm import licenses

GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
       "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
       "option) any later version.")
TEXTS = [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction", {"MIT"}),
    ("Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that "
     "the following conditions are met:", {"BSD"}),
    ("Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/", {"Apache-2.0"}),
    (GNU.format("", 3), {"GPL-3.0"}), (GNU.format("", 2), {"GPL-2.0"}),
    (GNU.format("Lesser ", 3), {"LGPL-3.0"}), (GNU.format("Affero ", 3), {"AGPL-3.0"}),
    ("The GNU General Public License is a free, copyleft license for software and other kinds of works.", {"GPL-3.0"}),
    ("// SPDX-License-Identifier: MIT", {"MIT"}), ("# SPDX-License-Identifier: GPL-3.0-or-later", {"GPL-3.0"}),
    ("Released under the MIT License. SPDX-License-Identifier: MIT", {"MIT"}),
    ("Licensed under the Apache License v2.0", {"Apache-2.0"}), ("Licensed under the MIT License", {"MIT"}),
    ("Released under CC BY-NC 4.0.", {"CC-BY-NC-4.0"}), ("Shared under the GNU General Public License v3.0", {"GPL-3.0"}),
    ("Licensed under the GNU General Public License, version 2", {"GPL-2.0"}),
    ("This work is licensed under the GNU General Public License, version 2", {"GPL-2.0"}),
    ("It is not released under the MIT License", set()), ("It is no longer licensed under the ISC License", set()),
    ("It is not released under the MIT License but is released under the ISC license.", {"ISC"}),
    ("Licensed under the GNU Lesser General Public License v2.1", {"LGPL-2.1"}), ("SPDX-License-Identifier: ISC", {"ISC"}),
    ("under the GNU Lesser General Public License version 2.1", {"LGPL-2.1"}),
    ("subject to the terms of the Mozilla Public License, v. 2.0. Published under the Mozilla Public License 2.0", {"MPL-2.0"}),
    ("Released under the MIT License. Licensed under the Apache License, Version 2.0.", {"MIT", "Apache-2.0"}),
    ("All rights reserved.", {"proprietary"}), ("A permission to redistribute the license.", set()), (None, set()),
]


@pytest.fixture(scope="module")
def found(spark):
    docs = spark.createDataFrame([(k, text and f"Some words before. {text} And after.") for k, (text, _) in enumerate(TEXTS)],
                                 "doc_id long, text string")
    return [(row.doc_id, row.license) for row in licenses.find_notices(docs).collect()]


def test_texts_and_headers_of_licenses(found):
    assert sorted(found) == sorted((k, name) for k, (_, names) in enumerate(TEXTS) for name in names)


def test_whole_texts(spark):
    """Each whole text is its own license, also with a copyright line above, words changed, and another text after it."""
    texts = {path.stem: path.read_text() for path in (Path(licenses.__file__).parent / "license_texts").glob("*.txt")}
    names, rows = sorted(texts), []
    for k, name in enumerate(names):
        changed = texts[name].split()
        changed[len(changed) // 2] = "changed"
        rows += [(3 * k, texts[name], {name}),
                 (3 * k + 1, f"Copyright 2020 A. Person. All rights reserved.\n{' '.join(changed)}", {name}),
                 (3 * k + 2, f"{texts[name]}\n{texts[names[k - 1]]}", {name, names[k - 1]})]
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    found = {(row.doc_id, row.license) for row in licenses.find_notices(docs).collect()}
    assert found == {(doc_id, name) for doc_id, _, expected in rows for name in expected}


def test_containment_equals_comparing_all_places(spark):
    """Notices of many lengths, with words changed at random, against plain sets around every place."""
    random = Random(5)
    notices = {f"n{size}": " ".join(f"n{size}w{k}" for k in range(size)) for size in (1, 3, 5, 8, 19, 20, 40, 67, 68, 150)}
    texts, expected = [], set()
    for doc_id in range(200):
        name, notice = random.choice(sorted(notices.items()))
        found = notice.split()
        for _ in range(random.randrange(1 + len(found) // 12)):
            found[random.randrange(len(found))] = "changed"
        before = [f"f{random.randrange(50)}" for _ in range(random.randrange(60))]
        texts.append((doc_id, " ".join([*before, *found, "after"])))
        width = min(5, len(notice.split()))
        own, there = ({tuple(words[k:k + width]) for k in range(len(words) - width + 1)} for words in (notice.split(), found))
        if 5 * len(own & there) >= 4 * len(own):
            expected.add((doc_id, name, len(own & there) / len(own)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {(row.doc_id, row.license, row.containment) for row in licenses.find_notices(docs, notices).collect()}
    assert found == expected
