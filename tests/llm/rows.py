"""Made-up documents with odd content, shared by the tests of this folder."""

ODD_TEXTS = [
    None,
    "",
    "   \n\t ",
    "the same words again and again in this text",
    "the same words again and again in this text",
    "The Same words AGAIN and again in this text",
    "déjà vu   çà et là 😀 <|endoftext|> x",
    "one",
    "one two",
    "\x01 marks \x02 inside\x01",
    "a" * 5000,
    "word " * 30_000,
    "1.2.3.4 a@b.co 4111 1111 1111 1111 +1 (555) 010-9999 token=abcdefghijklmnop",
]


def documents(spark, texts=ODD_TEXTS, **columns):
    """(doc_id, text, lang, source, n_chars), with columns whose names operators use themselves."""
    rows = [(i, t, None, ["b", "a", None][i % 3], None, "x", -1.0, 7) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, fp string, score double, size int"
    return spark.createDataFrame(rows, schema)
