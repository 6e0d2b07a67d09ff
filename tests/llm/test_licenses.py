import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sitebook.llm import jobs, licenses
from sitebook.llm.license_texts import Template, standard_templates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    read_sample_rows,
    write_documents,
)

TEMPLATES = standard_templates()
TEMPLATE_INDEX = licenses.TemplateIndex(TEMPLATES)
NOTICES = {
    "licensed under the GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "all-rights-reserved",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "Released under the MIT License": "MIT",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
}


def get_license_text(template: Template) -> str:
    return re.sub(r"[][]", "", template.text).strip().rstrip("./")


def scan(text: str) -> list[tuple]:
    matches = TEMPLATE_INDEX.scan([text], licenses.MIN_COVERAGE)[0]
    return [
        (match.license, text[match.start : match.end], match.coverage)
        for match in matches
    ]


@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_wide_band_gives_optimal_local_alignment(template, text):
    scores = {}
    for i, a in enumerate(template):
        for j, b in enumerate(text):
            gap_score = max(scores.get((i - 1, j), 0), scores.get((i, j - 1), 0)) - 1
            scores[i, j] = max(
                0, gap_score, scores.get((i - 1, j - 1), 0) + (2 if a == b else -1)
            )
    score, pairs = licenses.align(template, text, -12, 12)
    assert score == max(scores.values(), default=0)
    assert all(
        template[template_pos] == text[text_pos]
        for template_pos, text_pos in pairs.items()
    )


def test_each_template_matches_only_its_own_license_at_any_offset():
    for i, template in enumerate(TEMPLATES):
        text = f"😀 é {generate_text(i, i)}. {get_license_text(template)}. {generate_text(1, 30)}"
        assert scan(text) == [(template.license, get_license_text(template), 1.0)]


def test_edited_and_rewrapped_license_matches_with_lower_coverage():
    # Synthetic edits: replace, delete and insert words in an uppercased, comment-prefixed license.
    words = get_license_text(TEMPLATES[0]).upper().split()
    words[20:22], words[60:64], words[100:100] = (
        ["OUR", "PROGRAM"],
        [],
        generate_text(1, 6).split(),
    )
    edited = "\n * ".join(words)
    ((license, span, coverage),) = scan(
        f"{generate_text(2, 500)} {edited} {generate_text(3, 500)}"
    )
    assert (license, span) == ("MIT", edited)
    assert 0.93 < coverage < 0.99


def test_near_misses_and_fragments_do_not_match():
    assert scan("Released under the ACME License. Some rights reserved.") == []
    assert scan("Licensed under the Apache License, Version 1.1") == []
    assert scan(get_license_text(TEMPLATES[0])[:300]) == []
    assert TEMPLATE_INDEX.scan(["Released under the", "MIT License"], 0.7) == [[], []]


def test_reports_all_adjacent_notices():
    assert len(scan("All rights reserved. " * 2_000)) == 2_000
    assert len(scan("Released under the MIT License\n" * 300)) == 300


def test_report_includes_span_of_each_notice_in_sample(spark, tmp_path):
    texts = EDGE_CASE_TEXTS * 2 + [f"{generate_text(1, 300_000)} All rights reserved"]
    texts += [row["text"] for row in read_sample_rows("documents")]
    report = collect_by_id(jobs.license_report(spark, write_documents(tmp_path, texts)))
    for doc_id, text in enumerate(texts):
        notices = list(re.finditer("|".join(map(re.escape, NOTICES)), text or ""))
        for notice in notices:
            assert (
                f"{NOTICES[notice[0]]}:{notice.start()}:{notice.end()}"
                in report[doc_id].spans
            )
        if not re.search("(?i)licen|rights|released", text or ""):
            assert report[doc_id] == (doc_id, 0, None, None, "")
    assert {row.license for row in report.values()} == {None, *NOTICES.values()}


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="too short"):
        licenses.TemplateIndex([Template("MIT", "MIT")])
