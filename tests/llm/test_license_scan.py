import random

import pytest

from stormledger.llm import queries
from stormledger.llm.license_scan import scan_licenses
from stormledger.llm.license_templates import iter_standard_templates
from tests.comparing import ordered
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

NOTICES = {
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Released under the MIT License": "MIT",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
}


def scan_texts(spark, texts, **options):
    """Return a list of (license ID, coverage, matched text) tuples for each input text."""
    rows = ordered(scan_licenses(documents(spark, enumerate(texts)), **options))
    return [
        [
            (license_id, coverage, texts[doc_id][start:end])
            for license_id, coverage, start, end in matches
        ]
        for doc_id, matches in rows
    ]


def test_each_template_matches_only_its_own_license(spark):
    rng = random.Random(13)
    license_texts = [
        (license_id, text.replace("{", "").replace("}", "").rstrip("."))
        for license_id, text in iter_standard_templates()
    ]
    texts = [
        f"é😀 {generate_text(rng, 20)}\n{text}.\n{generate_text(rng, 20)}"
        for _, text in license_texts
    ]
    assert scan_texts(spark, texts) == [
        [(license_id, 1, text)] for license_id, text in license_texts
    ]


def test_full_licenses_return_ids_and_full_spans_even_when_concatenated(spark):
    endings = {
        "MIT": "OTHER DEALINGS IN THE SOFTWARE",
        "ISC": "PERFORMANCE OF THIS SOFTWARE",
        "BSD-2-Clause": "DAMAGE",
        "BSD-3-Clause": "DAMAGE",
        "Unlicense": "OTHER DEALINGS IN THE SOFTWARE",
        "Apache-2.0": "limitations under the License",
        "MPL-2.0": "defined by the Mozilla Public License, v. 2.0",
        "GPL-2.0": "instead of this License",
        "GPL-3.0": "why-not-lgpl.html",
        "LGPL-2.1": "all there is to it",
        "LGPL-3.0": "that version for the\nLibrary",
        "CC0-1.0": "this CC0 or use of the Work",
        **dict.fromkeys(
            ["CC-BY-3.0", "CC-BY-SA-3.0", "CC-BY-SA-4.0"], "creativecommons.org"
        ),
    }
    longest_templates = dict(
        sorted(iter_standard_templates(), key=lambda template: len(template[1]))
    )
    full_matches = [
        (
            license_id,
            1,
            longest_templates[license_id].replace("{", "").replace("}", "").rstrip("."),
        )
        for license_id in endings
    ]
    assert all(
        text.endswith(endings[license_id]) for license_id, _, text in full_matches
    )
    expected = [
        *([match] * copies for match in full_matches for copies in (1, 2)),
        full_matches,
    ]
    assert (
        scan_texts(
            spark, [".\n\n".join(text for *_, text in matches) for matches in expected]
        )
        == expected
    )


def test_alignment_counts_matched_words_in_edited_copies(spark):
    rng = random.Random(14)
    template = [f"term{number}" for number in range(100)]
    texts, expected = [], []
    for _ in range(80):
        words = template.copy()
        for position in sorted(
            rng.sample(range(10, 90, 8), rng.randint(0, 6)), reverse=True
        ):
            words[position : position + rng.randint(0, 3)] = ["edit"] * rng.randint(
                0, 2
            )
        texts.append(
            f"{generate_text(rng, rng.randint(0, 3))} {' '.join(words)} {generate_text(rng, rng.randint(0, 3))}"
        )
        expected.append(
            [("made-up", len(set(words) & set(template)) / 100, " ".join(words))]
        )
    texts += [" ".join(template[:80]), " ".join(template[:79])]
    expected += [[("made-up", 0.8, texts[-2])], []]
    assert (
        scan_texts(spark, texts, templates=[("made-up", " ".join(template))])
        == expected
    )


def test_handles_multiple_matches_required_words_and_long_texts(spark):
    reserved_id = NOTICES["All rights reserved"]
    mit_notice = "RELEASED\n * under the MIT licence"
    texts = [
        "All rights reserved. all rights reserved; Released under the MIT License",
        mit_notice,
        "Released under the Nonesuch License",
        "This work is licensed under the GNU General Public License, version 9",
        f"{generate_text(random.Random(15), 300_000)} All rights reserved",
        *("reserved", "All rights"),
    ]
    assert scan_texts(spark, texts) == [
        [
            (reserved_id, 1, texts[0][:19]),
            (reserved_id, 1, texts[0][21:40]),
            ("MIT", 1, texts[0][42:]),
        ],
        [("MIT", 0.8, mit_notice.removesuffix(" licence"))],
        *([], [], [(reserved_id, 1, "All rights reserved")], [], []),
    ]


def test_handles_edge_cases_ties_and_empty_table_and_rejects_short_template(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "a b c")] * 2]
    result = scan_licenses(
        documents(spark, rows), [("first", "a b c"), ("second", "A B C")]
    )
    assert ordered(result) == [
        *[(None, [("first", 1, 0, 5)])] * 2,
        *((doc_id, []) for doc_id in range(len(EDGE_CASE_TEXTS))),
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [("short", "two words")])


def test_finds_license_notices_in_sample_documents(spark, data_dir):
    rows = queries.read(spark, data_dir).collect()
    expected = {
        (row.doc_id, license_id)
        for row in rows
        for text, license_id in NOTICES.items()
        if text in row.text
    }
    result = queries.document_licenses(spark, data_dir).collect()
    assert {row[:2] for row in result if row.coverage == 1} == expected != set()
    assert {row.doc_id for row in result} == {row.doc_id for row in rows}
