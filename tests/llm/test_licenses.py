import random
import re

import pytest

from tableguard.llm import licenses
from tableguard.llm.license_templates import (
    SPDX_TAG_NAME,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from tableguard.llm.queries import license_notices
from tests.llm.corpus import prose, plan_uses_python, table


def shingles(text):
    tokens = re.findall(
        r"[^\W_]+", re.sub(r"v(ersion|\.)?\s*(?=\d)", " ", (text or "").lower())
    )
    return set(zip(tokens, tokens[1:], tokens[2:]))


def brute_force_license_matches(rows):
    templates = [
        (name, shingles(text), shingles(required))
        for name, text, required in LICENSE_TEMPLATES
    ]
    docs = [(doc_id, shingles(text)) for doc_id, text in rows]
    return {
        (doc_id, name)
        for doc_id, doc_shingles in docs
        for name, template_shingles, required in templates
        if required <= doc_shingles
        and len(template_shingles & doc_shingles) >= 0.8 * len(template_shingles)
    }


def pairs(matches_df):
    return {(row.doc_id, row.license) for row in matches_df.collect()}


def test_detects_every_notice_at_every_offset_without_matching_similar_licenses(spark):
    templates = (
        template for template in LICENSE_TEMPLATES if template.license != SPDX_TAG_NAME
    )
    cases = [(template, offset) for template in templates for offset in range(5)]
    rows = [
        (
            doc_id,
            f"{prose(doc_id, offset)} {template.text.upper()} {prose(-doc_id, doc_id % 7)}",
        )
        for doc_id, (template, offset) in enumerate(cases)
    ]
    matches_df = licenses.scan_licenses(table(spark, rows))
    assert pairs(matches_df) == {
        (n, template.license) for n, (template, _) in enumerate(cases)
    }
    assert not plan_uses_python(matches_df)


def test_labels_common_notice_phrasings(spark):
    # These sentences are made up for the test.
    notices = {
        "Distributed under the MIT License. See LICENSE for more.": "MIT",
        "This project is licensed under the terms of the MIT licence": "MIT",
        "GNU General Public License v3.0": "GPL-3.0",
        "You may copy it under GPLv2, or ask us.": "GPL-2.0",
        "Covered by the GNU Lesser General Public License, Version 2.1": "LGPL-2.1",
        "GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007": "AGPL-3.0",
        'Licensed under the Apache License, Version 2.0 (the "License");': "Apache-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
        "We use the 3-clause BSD license": "BSD-3-Clause",
        "Text is available under the Creative Commons Attribution-ShareAlike 3.0": "CC-BY-SA-3.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License": "CC-BY-NC-ND-4.0",
        "Photo by A. Person (CC BY 2.0)": "CC-BY-2.0",
        "// SPDX-License-Identifier: ISC\nint main": "ISC",
        "/* SPDX-License-Identifier: LGPL-3.0-only */": "LGPL-3.0-only",
        "# SPDX-License-Identifier: MIT-0.": "MIT-0",
        "spdx-license-identifier: BSD-3-Clause-Clear": "BSD-3-Clause-Clear",
        "SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR MIT": "GPL-2.0+ MIT",
        "She studied at the MIT, runs Apache 2.0 and has a driving licence.": "",
        "Put an SPDX-License-Identifier in every file.": "",
    }
    actual = pairs(licenses.scan_licenses(table(spark, list(enumerate(notices)))))
    labels = enumerate(map(str.split, notices.values()))
    assert actual == {(doc_id, name) for doc_id, names in labels for name in names}


@pytest.mark.parametrize("rows_per_band", [1, 2])
def test_edited_notices_match_brute_force(spark, rows_per_band):
    long_templates = [
        template for template in LICENSE_TEMPLATES if len(template.text.split()) > 20
    ]
    rng, rows = random.Random(1), []
    for doc_id in range(120):
        notice = rng.choice(long_templates).text.split()
        for pos in rng.sample(range(len(notice)), doc_id % 4):
            notice[pos] = "edited"
        rows.append(
            (doc_id, f"{prose(doc_id, 40)} {' '.join(notice)} {prose(-doc_id, 40)}")
        )
    actual = pairs(
        licenses.scan_licenses(
            table(spark, rows), long_templates, rows_per_band=rows_per_band
        )
    )
    assert actual == brute_force_license_matches(rows) and 40 < len(actual) < 120


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License."
    fragments = ["GNU General Public", "General Public License", "Public License 3"]
    fragmented_notice = f" {prose(1, 200)} ".join(fragments)
    rows = [
        (1, None),
        (2, ""),
        (3, fragmented_notice),
        (None, notice),
        (4, notice),
        (4, notice),
    ]
    rows.append((5, f"{prose(5, 100_000)} {notice}"))
    docs_df = table(
        spark, [(*row, "x") for row in rows], "doc_id long, text string, license string"
    )
    result = licenses.scan_licenses(docs_df).orderBy("doc_id").collect()
    assert [row[:3] for row in result] == [
        (None, "MIT", 1),
        (4, "MIT", 1),
        (5, "MIT", 1),
    ]
    assert result[-1].near_word == pytest.approx(100_000, abs=licenses.WINDOW)
    assert licenses.scan_licenses(docs_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="at least 3 words"):
        licenses.scan_licenses(docs_df, [LicenseTemplate("X", "too short")])


@pytest.mark.parametrize("shortest, rows_per_band", [(1, 1), (3, 2), (40, 3)])
def test_lsh_band_count_is_minimal_for_miss_rate(shortest, rows_per_band):
    similarity = licenses.min_jaccard_similarity(shortest, 0.8)
    n_bands = licenses.min_lsh_bands(similarity, rows_per_band, 1e-3)
    band_miss_prob = 1 - similarity**rows_per_band
    assert band_miss_prob**n_bands <= 1e-3 < band_miss_prob ** (n_bands - 1)


def test_query_matches_brute_force(spark, sample):
    rows = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert (
        pairs(license_notices(spark, sample))
        == brute_force_license_matches(rows)
        != set()
    )
