"""Test that deduplication keeps one text per duplicate group and all unique texts."""

from lapledger.llm.copies import deduplicate_texts
from tests.llm.support import create_df, make_document_rows, generate_prose
from tests.support import collect_rows


def test_keeps_one_text_per_duplicate_group_and_language(spark, large_data_plans):
    base_text = generate_prose(99, 200)
    boilerplate = "all rights are reserved by the author"
    unique_texts = [
        *(f"{generate_prose(seed, 150)}\n{boilerplate}" for seed in range(30)),
        "one",
        "Two words",
    ]
    rows = make_document_rows(
        [
            *unique_texts,
            "one",
            *[base_text] * 50,
            *(f"{base_text} {n}" for n in range(300)),
        ]
    )
    rows += [(None, base_text, lang, None) for lang in ("de", "de", None, None)]
    actual = collect_rows(deduplicate_texts(create_df(spark, rows)))
    assert sorted(text for _, text in actual if base_text not in text) == sorted(
        unique_texts
    )
    assert sorted(str(lang) for lang, text in actual if base_text in text) == [
        "None",
        "de",
        "en",
    ]
