from __future__ import annotations

from random import Random

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows
from tillbook.llm.vocabulary import load_vocabulary
from tillbook.sources.scratch import materialize


def test_each_stage_affects_only_targeted_rows(spark, tmp_path):
    rng = Random(1)
    # The key, the benchmark item and the corrupted text are all synthetic test data.
    item_text = generate_text(rng, 30)
    fake_key = "0123456789abcdef" * 2
    clean_rows = [
        *[(n, generate_text(rng, 150)) for n in range(60)],
        (60, generate_text(rng, 30_000)),
    ]
    clean_rows.append((None, generate_text(rng, 150), None, None))
    text_before_secret = generate_text(rng, 150)
    dropped_by_stage = {
        "quality_rules": [
            (70, None),
            (71, ""),
            (72, generate_text(rng, 150).replace(" ", " ### ")),
        ],
        "near_dedup": [
            clean_rows[0],
            (73, clean_rows[1][1]),
            (74, apply_random_edits(rng, clean_rows[2][1], 2)),
        ],
        "decontamination": [(75, f"{generate_text(rng, 150)} {item_text}")],
        "secret_scan": [],
    }
    rows = [
        *clean_rows,
        (76, f"{text_before_secret} token={fake_key}"),
        *sum(dropped_by_stage.values(), []),
    ]
    benchmark = spark.createDataFrame([(1, item_text)], "item_id bigint, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))

    docs = with_clashing_columns(create_documents_df(spark, rows))
    *cleaning_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        result = materialize(stage(spark, docs, str(tmp_path)), name)
        for row in dropped_by_stage[name]:
            rows.remove(row)
        assert result.dtypes == docs.dtypes
        assert_same_rows(result.select("doc_id"), [row[:1] for row in rows])
        docs = result

    expected = [
        *[row[:2] for row in clean_rows],
        (76, f"{text_before_secret} token=[SECRET]"),
    ]
    assert_same_rows(
        docs.select("doc_id", "text", "n_chars"), [(i, t, len(t)) for i, t in expected]
    )
    processor = load_vocabulary().processor
    encoded = tokenize(spark, docs, str(tmp_path)).collect()
    assert_same_rows(
        [(row.doc_id, processor.decode(row.token_ids)) for row in encoded], expected
    )
