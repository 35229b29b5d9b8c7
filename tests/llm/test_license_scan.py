import math
import random

from innmart.llm.license_scan import find_licenses
from tests.llm.made_up import documents, random_text


def test_filtered_join_matches_brute_force(spark):
    rng = random.Random(0)
    words = random_text("words", 25).split()
    templates = [
        (f"t{size}", " ".join(rng.sample(words[:20], size)))
        for size in (1, 3, 4, 6, 7, 12, 16)
    ]
    texts = [
        rng.choices(words, [1 / (n + 1) for n in range(25)], k=rng.randrange(90))
        for _ in range(60)
    ]

    def brute_force_notices(text: list[str]) -> list[tuple]:
        matches = []
        for label, template in templates:
            template_words = set(template.split())
            half_block = 2 ** math.ceil(math.log2(len(template_words)))
            for start in (
                pos for pos, word in enumerate(text) if word in template_words
            ):
                if 100 * (
                    overlap := len(
                        template_words & set(text[start : start + 2 * half_block])
                    )
                ) >= 70 * len(template_words):
                    matches.append(
                        (start, label, 2 * half_block, overlap / len(template_words))
                    )
        return sorted(matches)

    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    result_df = find_licenses(docs_df, [*templates, ("none", "!")], percent=70)
    assert [row.notices for row in result_df.orderBy("doc_id").collect()] == list(
        map(brute_force_notices, texts)
    )
    assert (
        len({notice[1] for text in texts for notice in brute_force_notices(text)}) >= 6
    )


def test_detects_single_block_notice_at_every_offset(spark):
    notices = {
        "mit": "under the terms of the MIT License",
        "gpl-3.0": "GNU General Public License as published by the Free Software Foundation, either version 3",
    }
    # The text surrounding the notices is synthetic.
    cases = [
        (label, f"{random_text(n, n, 'xyz')} {notice} xyz")
        for label, notice in notices.items()
        for n in range(17)
    ]
    result_df = find_licenses(
        documents(spark, [(n, text) for n, (_, text) in enumerate(cases)])
    ).orderBy("doc_id")
    assert [
        {notice.label for notice in row.notices} for row in result_df.collect()
    ] == [{label} for label, _ in cases]


def test_detects_phrases_and_notices_and_handles_edge_cases(spark):
    wrapped_notice = " * Permission is hereby granted, free of\n * cost, to any person obtaining a copy of this\n * "
    rows = [
        (1, "é CC-BY cc by; ALL rights\nreserved, cc"),
        (2, "by the GNU Lesser General Public License"),
        (
            3,
            f"{random_text('long', 100_000, 'xyz')}\n{wrapped_notice}software and associated documentation files",
        ),
        *[(4, "The MIT campus needs no license to work under")] * 2,
        (5, ""),
        (None, None),
    ]
    results = (
        find_licenses(documents(spark, rows).coalesce(1)).orderBy("doc_id").collect()
    )
    assert [
        (row.doc_id, row.n_words, row.phrases, {notice.label for notice in row.notices})
        for row in results
    ] == [
        (None, 0, [], set()),
        (1, 9, [(1, "cc-by"), (3, "cc-by"), (5, "reserved")], set()),
        (2, 7, [(4, "gpl")], {"lgpl"}),
        (3, 100_020, [], {"mit"}),
        *[(4, 9, [], set())] * 2,
        (5, 0, [], set()),
    ]
