"""End-to-end pipeline tests on a synthetic corpus with one targeted case per stage."""

import random
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from matinee.llm.corpus import SCHEMAS
from tests.compare import rows
from tests.llm.texts import generate_text


def test_pipeline_applies_each_filter_and_packs_remaining_text(
    spark, frame, byte_vocabulary, tmp_path
):
    rng = random.Random(21)
    clean_texts = {doc_id: generate_text(rng, 150) for doc_id in range(20)}
    shared_suffix = generate_text(rng, 100)
    question = generate_text(rng, 20)
    prefixes = {30: generate_text(rng, 80) + ".", 31: generate_text(rng, 80) + ","}
    texts = {
        **clean_texts,
        20: None,
        21: generate_text(rng, 150).replace(" ", "### "),
        22: clean_texts[0],
        23: clean_texts[1].capitalize(),
        24: f"{generate_text(rng, 70)} {question} {generate_text(rng, 70)}",
        **{doc_id: prefix + shared_suffix for doc_id, prefix in prefixes.items()},
    }
    documents = [(doc_id, text, "en", None, None) for doc_id, text in texts.items()]
    frame([*documents, documents[5]], SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    frame([(1, question)], SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    tokenizer = Tokenizer.from_file(byte_vocabulary)
    expected_texts = clean_texts | prefixes
    assert rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "ids_crc32") == [
        (doc_id, crc32(np.array([*tokenizer.encode(text).ids, 2], "<u4")))
        for doc_id, text in expected_texts.items()
    ]


def test_removes_only_repeats_over_50_words_or_400_bytes(spark, frame):
    rng = random.Random(22)
    cjk_text = "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(267))
    three_letter_words = " ".join(
        "".join(rng.choices("cfhjqvwxyz", k=3)) for _ in range(51)
    )
    long_repeats = [generate_text(rng, 51), three_letter_words, cjk_text[:134]]
    short_repeats = [generate_text(rng, 50), cjk_text[134:]]

    texts, expected = [], []
    for passage in [*long_repeats, *short_repeats]:
        for opening, closing in ("()", "[]"):
            prefix = f"{generate_text(rng, 30)} {opening}"
            suffix = f"{closing} {generate_text(rng, 30)}"
            texts.append(prefix + passage + suffix)
            expected.append(prefix + suffix if passage in long_repeats else texts[-1])

    docs_df = frame(
        [(doc_id, text, "en", None, None) for doc_id, text in enumerate(texts)],
        SCHEMAS["documents"],
    )
    actual = rows(
        corpus_pipeline.suffix_array_dedup(spark, docs_df, ""),
        "doc_id",
        "text",
        "n_chars",
    )
    assert actual == [(doc_id, text, len(text)) for doc_id, text in enumerate(expected)]


def test_cli_writes_sequences_with_token_ids(spark, frame, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    frame([(1, None, None, None, None)] * 2, SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/sequences"])
    assert rows(spark.read.parquet(f"{tmp_path}/sequences")) == [
        (0, np.array([2, 2], "<u4").tobytes(), [1, 1], [0, 1])
    ]


def test_all_stages_handle_empty_corpus(spark, frame, tmp_path):
    for table in ("documents", "benchmark"):
        frame([], SCHEMAS[table]).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
