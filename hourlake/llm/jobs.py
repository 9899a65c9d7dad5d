"""The corpus jobs over the stored tables: each applies one operator to a whole table with production settings.

Results are small digests of the operators' outputs, so that runs can be compared without storing texts again.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.llm import bpe, chat, chat_repair, line_labels, packing, personal_data, rule_ensemble, secrets, simhash, substrings, token_counts, top_products, vector_codes
from hourlake.llm.texts import SPACES
from hourlake.session import scratch_dir
from hourlake.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file of the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint in hexadecimal and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(documents(spark, data_dir), shingle=3, max_distance=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, how many repeat a passage of an earlier document, and a digest of the rest."""
    cut = substrings.without_repeats(documents(spark, data_dir).select("doc_id", "text"), window=13)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


#: Texts beyond this many tokens don't fit a training window.
TOKEN_LIMIT = 4096


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's size in bytes and SentencePiece tokens, and whether it exceeds a training window."""
    docs = documents(spark, data_dir).select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_counts.token_counts(docs, tokenizer_file("piece_bpe_32k.model", tokenizers), keep=["n_bytes"])
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    decoded = bpe.decode(bpe.encode(documents(spark, data_dir), ranks), ranks)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return decoded.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its token ids."""
    pieces = packing.pack(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json", tokenizers), length=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


#: Documents that score less are taken for low quality.
QUALITY_THRESHOLD = 0.3


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, whose labels no model learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_model(docs: DataFrame, spark: SparkSession, data_dir: str) -> rule_ensemble.RuleModel:
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return rule_ensemble.fit(docs, labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score, and whether it reaches the threshold."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    scored = rule_ensemble.score(docs, quality_model(docs, spark, data_dir))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts behind the line-based quality rules, and whether each document is kept."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    judged = line_labels.judge(docs, line_labels.train(docs, labels))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_words")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where all of them lie."""
    found = secrets.scan(documents(spark, data_dir).select("doc_id", "text", "source")).drop("text", "source")
    kinds = F.transform("secrets", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k.name))).cast("long").alias(f"n_{k.name}") for k in secrets.BASE]
    base = secrets.spans(F.filter("secrets", lambda x: x["rank"] < len(secrets.BASE)))
    copied = F.size(F.filter("secrets", lambda x: x["copied"])).cast("long")
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), secrets.spans(F.col("secrets")).alias("spans"), copied.alias("n_copied"))


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where all of it and the words that reveal it lie."""
    found = personal_data.scan(documents(spark, data_dir).select("doc_id", "text"))
    names = [k.name for k in personal_data.KINDS]
    kinds = F.transform("personal", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, name))).cast("long").alias(f"n_{name}") for name in names]
    base = personal_data.spans(F.filter("personal", lambda x: x["rank"] < len(names)))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), personal_data.spans(F.col("personal")).alias("spans"))


def finite(vector: str) -> Column:
    """Whether a vector's components are all known and finite numbers; rounding would make numbers of the others."""
    return F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's code, how far the code is from it, and that distance summed over all vectors of its label.

    Components are rounded down to whole 4096ths, so that the codebooks come out the same on any cluster.
    """
    steps = F.transform("embedding", lambda x: F.floor(4096 * x.cast("double")))
    vectors = read_table(spark, data_dir, "embeddings").where(finite("embedding")).select("vec_id", "label", steps.alias("vector"))
    coded, books = vector_codes.compress(vectors, parts=8, entries=16, rounds=6, keep=["label"])
    root = scratch_dir(spark, "codes")
    coded.write.parquet(f"{root}/vectors")
    coded = spark.read.parquet(f"{root}/vectors")
    # Written as well, so that Spark knows how few labels there are before it plans the join.
    coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).write.parquet(f"{root}/labels")
    labels = spark.read.parquet(f"{root}/labels")
    digits = F.array_join(F.transform("code", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "")
    entries = ",".join(str(x) for book in books for entry in book for x in entry)
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", digits.alias("code"), "error", "label_error", F.sha2(F.lit(entries), 256).alias("codebooks_sha256")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth one, over components rounded to whole 256ths."""
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    vectors = read_table(spark, data_dir, "embeddings").where(finite("embedding")).select("vec_id", steps.alias("embedding"))
    found = top_products.top_products(vectors, F.col("vec_id") % 50 == 0, k=5)
    return found.withColumn("score", F.col("score").cast("long"))


_CHAT_DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_rewritten long"


def _digest_chats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of each conversation, whose pieces follow each other; its text is never held as a whole."""
    names = [c.split()[0] for c in _CHAT_DIGEST.split(", ")]
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())

    def rows(done: list[list]) -> pa.RecordBatch:
        columns = zip(*([x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in done), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    now: list = []
    for batch in batches:
        done = []
        for x in batch.to_pylist():
            if x["position"] == 0:
                done += [now] if now else []
                now = [x["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
            for role, text in chat.read_turns(x["piece"]):
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
            learned = chat.unescape(x["piece"][x["loss_start"] : x["loss_end"]])
            now[3] += len(learned)
            now[4].update(learned.encode())
            now[5] += len(x["piece"])
            now[6] += x["rewritten"]
        if done:
            yield rows(done)
    if now:
        yield rows([now])


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: digests of their turns and of what a model learns from."""
    return chat.format_chats(turns).mapInArrow(_digest_chats, _CHAT_DIGEST)


_REPAIR_COUNTS = ("gaps", *chat_repair.FAULTS, "illegal", "cost")


class _Repaired:
    """What is counted while the turns of one conversation pass by."""

    def __init__(self, conversation: int):
        self.conversation, self.counts, self.edits = conversation, dict.fromkeys(_REPAIR_COUNTS, 0), []
        self.turn, self.before, self.digest, self.begun = None, None, hashlib.sha256(), False

    def add(self, turn: int | None, fault: str | None, was: str | None, edit: str, role: str | None, text: str | None) -> None:
        self.edits.append(edit)
        self.counts["cost"] += chat_repair.COSTS[edit]
        if fault:
            self.counts[fault] += 1
            self.counts["cost"] += chat_repair.CUT * (fault == "truncated" and edit != "D")
        if was is not None:
            self.counts["illegal"] += self.before is not None and self.before + was[:1] not in ("su", "ua", "au")
            self.before = was[:1]
        if turn is not None:
            self.counts["gaps"] += 0 if self.turn is None else max(0, turn - self.turn - 1)
            self.turn = turn
        if role is not None:
            self.digest.update(f"{chr(10) * self.begun}{role}:{text}".encode())
            self.begun = True

    def row(self) -> tuple:
        return (self.conversation, *self.counts.values(), "".join(self.edits), self.digest.hexdigest())


def repaired_chats(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The faults of each of the ``conversations``, the cheapest edits that mend it, and a digest of the mended turns.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the neighbours whose roles
    don't follow each other. A conversation without turns has no faults and needs no edits.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for conversation, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now is None or now.conversation != conversation:
                    done += [now] if now else []
                    now = _Repaired(conversation)
                now.add(*row)
            yield packed(done)
        yield packed([now] if now else [])

    def packed(done: list[_Repaired]) -> pa.RecordBatch:
        kinds = [pa.int64()] * (1 + len(_REPAIR_COUNTS)) + [pa.string()] * 2
        columns = zip(*(x.row() for x in done), strict=True) if done else [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["conv_id", *_REPAIR_COUNTS, "audit", "repaired_sha256"])

    kinds = f"conv_id long, {', '.join(f'{c} long' for c in _REPAIR_COUNTS)}, audit string, repaired_sha256 string"
    found = chat_repair.repair(turns).mapInArrow(digest, kinds)
    none = {c: 0 for c in _REPAIR_COUNTS} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return conversations.select("conv_id").distinct().join(found, "conv_id", "left").fillna(none)
