import random

import pytest

from marketlake.llm import jobs, licenses
from marketlake.llm.license_templates import LICENSE_TEXTS, common_templates
from marketlake.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text, read_rows
from tests.support import make_df, sorted_rows

SAMPLE_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-rights-reserved",
    "Released under the MIT License.": "MIT",
}


@pytest.mark.parametrize("containment", [0.3, 0.8, 1.0])
def test_band_rows_bound_miss_probability_for_every_chunk_size(containment):
    for size in range(1, licenses.STRIDE + 1):
        assert (
            licenses.miss_probability(
                size, licenses.choose_band_rows(size, containment), containment
            )
            <= licenses.MAX_MISS_PROBABILITY
        )


def test_detects_sample_notices_without_false_positives(spark, medium_data):
    expected = [
        (
            doc_id,
            ",".join(name for notice, name in SAMPLE_NOTICES.items() if notice in text),
        )
        for doc_id, text, *_ in read_rows(medium_data)
    ]
    assert sorted_rows(
        jobs.find_licenses(spark, medium_data).select("doc_id", "licenses")
    ) == sorted(expected)


def test_detects_edited_templates_at_every_offset_with_exact_containment(spark):
    rng, rows, expected = random.Random(1), [], []
    templates = {
        f"L{size}": [f"t{size}x{i}" for i in range(size)]
        for size in (3, 7, 11, 22, 40, 150)
    }
    for doc_id in range(240):
        name = rng.choice(list(templates))
        words = [word if rng.random() > 0.05 else "edited" for word in templates[name]]
        containment = sum(
            "edited" not in words[start : start + 3] for start in range(len(words) - 2)
        ) / (len(words) - 2)
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, doc_id % 17)} {' '.join(words)} {generate_text(rng, doc_id % 3)}",
            )
        )
        expected.append(
            (doc_id, [name], [containment]) if containment >= 0.8 else (doc_id, [], [])
        )
    template_rows = [(name, " ".join(words)) for name, words in templates.items()]
    template_rows += [
        template_rows[0],
        (None, "t3x0 t3x1 t3x2"),
        ("short", "t3x0 t3x1"),
        ("none", None),
    ]
    result_df = scan_licenses(
        make_documents(spark, rows),
        make_df(spark, {"license": "string", "text": "string"}, template_rows),
    )
    assert (
        sorted_rows(
            result_df.select("doc_id", "notices.license", "notices.containment")
        )
        == expected
    )


def test_similar_license_versions_scattered_phrases_and_edge_cases(spark):
    rng = random.Random(2)
    mit_words = LICENSE_TEXTS["MIT"][-1].split()
    header = (
        "# you can redistribute it and/or modify it under the terms of the GNU General Public License as published\n"
        "# by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
    )
    scattered = " ".join(
        f"{' '.join(mit_words[start : start + 8])} {generate_text(rng, 100)}"
        for start in range(0, len(mit_words), 6)
    )
    rows = [
        (1, header),
        (1, header),
        (2, scattered),
        (3, f"{EDGE_CASE_ROWS[-1][1]} cc by-sa 4.0, ALL RIGHTS\nRESERVED"),
    ]
    result_df = scan_licenses(
        make_documents(spark, rows + EDGE_CASE_ROWS), common_templates(spark)
    )
    actual = sorted_rows(result_df.select("doc_id", "notices.license"))
    assert len(actual) == len(rows + EDGE_CASE_ROWS)
    assert [row for row in actual if row[1]] == [
        (1, ["GPL-2.0"]),
        (1, ["GPL-2.0"]),
        (3, ["CC-BY-SA-4.0", "LicenseRef-All-rights-reserved"]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        scan_licenses(make_documents(spark, []), common_templates(spark)).collect()
        == []
    )
