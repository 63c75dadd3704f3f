"""End-to-end tests for the corpus pipeline, checking the output of each stage."""

from collections import Counter

import corpus_pipeline
from hitmeter.scratch import materialize
from tests.llm.support import generate_text
from tests.support import to_multiset, write_parquet

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, score INT"
)
LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"


def write_corpus(data_dir, texts, labels):
    rows = [(n, text, None, ("a", "b", None)[n % 3], None, 0) for n, text in texts]
    write_parquet(data_dir / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    write_parquet(data_dir / "labels.parquet", LABELS_SCHEMA, labels)
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path, monkeypatch):
    # Add synthetic toxic and low-quality text. Only the first 200 documents are labelled.
    toxic_ids = range(0, 300, 10)
    low_quality_ids = range(1, 300, 10)
    texts = {n: generate_text(n, 80) + " idiot" * (n in toxic_ids) for n in range(300)}
    texts |= {n: texts[n].upper().replace(" ", "!! ") for n in low_quality_ids}
    texts |= {300: texts[2], 301: f"{texts[3]} and more"}
    labels = [
        (n, int(n not in low_quality_ids), int(n in toxic_ids)) for n in range(200)
    ]
    data_dir = write_corpus(tmp_path, [*texts.items(), (4, texts[4])], labels)
    stage_dfs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: stage_dfs.append(materialize(df)) or stage_dfs[-1],
    )
    pieces_df = corpus_pipeline.run(spark, data_dir)

    input_dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    assert [df.dtypes for df in stage_dfs[:-1]] == [input_dtypes] * 4
    non_toxic, high_quality, deduplicated, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs[:-1]
    )
    assert set(non_toxic) == set(texts) - set(toxic_ids)
    assert set(high_quality) == set(non_toxic) - set(low_quality_ids)
    assert deduplicated == Counter(set(high_quality) - {300, 301})
    assert set(mixed) < set(deduplicated)
    source_counts = Counter(n % 3 for n in mixed.elements())
    assert [source_counts[source] for source in range(3)] == [150, 60, 30]
    assert to_multiset(pieces_df, "doc_id") == {
        (n,): copies for n, copies in mixed.items()
    }


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
