"""Language identification by compression.

Text compresses best after text of its own language.  Each language has a
zstandard dictionary of raw sample text; a document is compressed with each
of them and gets the language of the smallest result.  Where the two smallest
results are nearly equal, the document is rejected as undecided.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowkeeper.llm.common import read

#: The sample that is learned from: this many documents of each language, this
#: many characters of each, and this many bytes in the dictionary.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS, DICTIONARY_BYTES = 400, 2000, 1 << 17
#: Groups of input tasks from which the sample is chosen separately at first.
SAMPLE_PARTS = 32
#: Bytes compressed at a time, so that a long text cannot become its own dictionary.
PIECE = 2048
LEVEL = 3
#: A document is rejected if its best result is not smaller than the next by this share.
MIN_MARGIN = 0.001
#: The language of texts without a letter.
UNKNOWN = "und"

#: ASCII letters, blanks for all other ASCII characters; other bytes stay.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def _plain(text: str) -> bytes:
    """Lower-case letters with single blanks between words."""
    return b" ".join(text.lower().encode().translate(_LETTERS).split())


def learn(labelled: DataFrame) -> dict[str, bytes]:
    """Sample text for each ``lang`` of ``text, lang, doc_id``, a bounded amount whatever the input.

    The documents are chosen by a hash of their id.  Rows without text or
    language are passed over.  The best of all input tasks are first thinned out
    in :data:`SAMPLE_PARTS` groups of tasks, so that no task gets all of them.
    """
    order = [F.xxhash64("doc_id"), "doc_id", "text"]
    sample = (labelled.filter("lang IS NOT NULL AND text IS NOT NULL")
              .select("lang", "doc_id", F.substring("text", 1, SAMPLE_CHARACTERS).alias("text"))
              .withColumn("part", F.spark_partition_id() % SAMPLE_PARTS))
    for group in (["lang", "part"], ["lang"]):
        ranked = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        sample = sample.withColumn("rank", ranked).filter(F.col("rank") <= SAMPLE_DOCUMENTS)
    texts: dict[str, list[bytes]] = {}
    for row in sample.orderBy("lang", "rank").select("lang", "text").toLocalIterator():
        texts.setdefault(row["lang"], []).append(_plain(row["text"]))
    return {lang: b" ".join(parts)[:DICTIONARY_BYTES] for lang, parts in texts.items()}


def identify(docs: DataFrame, model: dict[str, bytes], out: str = "language") -> DataFrame:
    """Add ``out``: a struct of ``lang``, ``score`` (0 to 1) and ``rejected``.

    The score is the share by which the best result is smaller than the next.
    A text that is NULL or has no letter gets :data:`UNKNOWN`, score 0, and is
    rejected; so is every text if nothing was learned.  Equal results go to the
    first language in alphabetical order and are rejected.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        coders = []
        for lang, sample in sorted(model.items()):
            dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            coders.append((lang, zstandard.ZstdCompressor(
                level=LEVEL, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False)))

        def judge(text: str | None) -> dict:
            if not coders or text is None or not any(map(str.isalpha, text)):
                return {"lang": UNKNOWN, "score": 0.0, "rejected": True}
            plain = _plain(text)
            pieces = [plain[i:i + PIECE] for i in range(0, len(plain), PIECE)]
            sizes = sorted((sum(len(coder.compress(p)) for p in pieces), lang) for lang, coder in coders)
            margin = 1.0 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 and pieces else float(len(sizes) == 1)
            return {"lang": sizes[0][1], "score": margin, "rejected": margin < MIN_MARGIN}

        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])
        for batch in batches:
            at = batch.schema.get_field_index("text")
            found = pa.array([judge(text.as_py()) for text in batch.column(at)], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, out])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}`{out}` struct<lang: string, score: double, rejected: boolean>")


def held_out() -> Column:
    """Whether a document is kept from the learning sample: one in five, by its id; none without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def drop_undecided(docs: DataFrame) -> DataFrame:
    """The documents whose text is in a learned language; all columns stay."""
    model = learn(docs.filter(~held_out()))
    return identify(docs, model, "_language").filter("NOT _language.rejected").drop("_language")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four in five of them."""
    docs = read(spark, root, "documents")
    model = learn(docs.filter(~held_out()))
    return (identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
                    F.col("language.score").alias("score"), F.col("language.rejected").alias("rejected")))
