from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from staymix.llm.tables import PIECE_MODEL, SCHEMAS
from tests.llm.support import get_tokenizer_path, load_sample_rows
from tests.support import get_sample_dir


def test_pipeline_applies_every_stage(spark, monkeypatch):
    processor = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    original_materialize = corpus_pipeline.materialize
    stage_dfs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: stage_dfs.append(original_materialize(df)) or stage_dfs[-1],
    )
    encoded_rows = corpus_pipeline.run(spark, get_sample_dir("sf0.01")).collect()

    assert all(
        df.schema == spark.createDataFrame([], SCHEMAS["documents"]).schema
        for df in stage_dfs[:3]
    )
    filtered, deduped, decontaminated = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs[:3]
    )
    assert (
        decontaminated.items()
        < deduped.items()
        < filtered.items()
        < set(load_sample_rows("sf0.01"))
    )
    labels = load_sample_rows("sf0.01", "labels")
    assert sum(
        (doc_id in filtered) != quality for doc_id, quality in labels
    ) <= 0.01 * len(labels)
    assert len(set(deduped.values())) == len(deduped) < len(set(filtered.values()))
    benchmark_items = [text for _, text in load_sample_rows("sf0.01", "benchmark")]
    assert decontaminated == {
        doc_id: text
        for doc_id, text in deduped.items()
        if not any(item in text for item in benchmark_items)
    }
    assert {
        row.doc_id: processor.decode(row.piece_ids) for row in encoded_rows
    } == decontaminated
