"""Token ids of texts against the tokenizer run on each text alone."""

from tessera.llm import word_tokens


def test_ids_and_decoded_texts_equal_the_tokenizers_own(spark, monkeypatch):
    # Slices of a few texts, so that words are listed by several.
    monkeypatch.setattr(word_tokens, "SLICE_CHARACTERS", 300)
    texts = ["It's a test, isn't it?", "", None, "  \n\t ", "a\x1cb \x1f c", "x" * 5000, "é É ΑΣ ς İ  　中文 ",
             "stop<|endoftext|>go <|startoftext|>", "the cat the dog the cat", "the cat the dog the cat", "\u0085 12 3.5€ \U0001f600",
             " ".join(f"word{i % 90}" for i in range(3000))]
    rows = [(i % 11 if i else None, text, "kept", [1]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, ids array<int>").coalesce(3)
    tokenizer = word_tokens.load_tokenizer()
    encoded = word_tokens.encode_texts(docs, tokenizer)
    assert encoded.columns == ["doc_id", "word", "ids"]
    found = word_tokens.decode_ids(encoded, tokenizer).collect()
    expected = []
    for doc_id, text, word, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, word, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_no_texts_and_null_ids(spark):
    tokenizer = word_tokens.load_tokenizer()
    empty = spark.createDataFrame([], "text string")
    assert word_tokens.encode_texts(empty, tokenizer).collect() == []
    ids = spark.createDataFrame([(1, None), (2, [])], "n int, ids array<int>")
    decoded = {r.n: r.decoded for r in word_tokens.decode_ids(ids, tokenizer).collect()}
    assert decoded == {1: None, 2: ""}


def test_documents_table(spark, odd):
    rows = word_tokens.document_tokens(spark, odd)
    assert rows.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert rows.count() == spark.read.parquet(f"{odd}/documents.parquet").count()
