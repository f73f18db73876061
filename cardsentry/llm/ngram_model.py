"""A word trigram language model in Elias-Fano tries, and texts' scores under it.

Spark counts every run of three words in the training documents; runs of two and
single words follow from those.  A trie has three levels: words, the words that
follow each, and those that follow both.  Each level has a growing sequence of
pointers to where an entry's followers begin, and the followers themselves, each
added to the last one of the entry before, so that they grow too.  Elias-Fano coding
keeps the low bits of such a sequence as they are and the high bits as gaps in a bit
string.  Probabilities are quantised to 16 bits, and the most frequent ones take a byte.

The trie is cut into shards by the hash of a pair of words, which spreads the pairs of
a common word.  Each shard is a file in the shared folder, built by one task and
memory-mapped by those that score, so a model may be larger than memory.

Probabilities use absolute discounting: what is seen has its count less ``DISCOUNT``
over its context's, and what this leaves of the context is spread by the probabilities
after the shorter context.

Defined results: a null text is empty and scored as its end alone, as are texts
of blanks; without training documents all words are unknown; repeated rows count
as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.language import held_out
from cardsentry.llm.shared import create, local_path, map_batches, run_folder, store
from cardsentry.llm.words import lowered, mixed, utf8, word_hashes

DISCOUNT = 0.75
#: Bytes of training text for each shard of pairs, and for each file of words.
SHARD_BYTES, WORD_BYTES = 8_000_000, 32_000_000
#: Tokens that a task counts, or scores, at a time.
COUNTED, SCORED = 2_000_000, 500_000
#: The mark between texts: their end, and what comes before their first word.
EDGE = np.uint64(1)
#: Quantised logarithms: steps of a 4096th from 0 down to -16.
STEPS = 4096
#: Quantised logarithms that take one byte in a shard; the byte above them marks others.
COMMON = 255
#: Counts of pairs are kept as parts of this, to have logarithms below 0.
MOST = 1e15
HALF = np.uint64(32)
LOW_HALF = np.uint64(2**32 - 1)


class EliasFano:
    """A growing sequence of 64-bit numbers as flat arrays.  ``ones`` and ``zeros``
    count the bits before each word of the bit string ``high``."""

    def __init__(self, low: np.ndarray, high: np.ndarray, ones: np.ndarray, zeros: np.ndarray):
        self.high, self.ones, self.zeros = high, ones, zeros
        self.low = low.reshape(int(ones[-1]), -1) if ones[-1] else low.reshape(0, 0)
        self.low_bits = np.uint64(8 * self.low.shape[1])

    @staticmethod
    def pack(values: np.ndarray) -> dict[str, np.ndarray]:
        n, top = len(values), int(values[-1]) if len(values) else 0
        # Low parts are whole bytes; the high parts then take a few bits for each number.
        size = min(7, ((top // max(1, n)).bit_length() + 5) // 8)
        low = np.ascontiguousarray(values, np.uint64).view(np.uint8).reshape(n, 8)[:, :size]
        high = (values >> np.uint64(8 * size)).astype(np.int64)
        bits = np.zeros(-(-((int(high[-1]) if n else 0) + n + 2) // 64) * 64, np.uint8)
        bits[high + np.arange(n)] = 1
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        ones = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
        return {"low": low.ravel(), "high": words, "ones": ones.astype(np.uint32),
                "zeros": (64 * np.arange(len(ones)) - ones).astype(np.uint32)}

    def _select(self, k: np.ndarray, bit: int) -> np.ndarray:
        """The position in the bit string of one (or zero) number ``k``, from 0."""
        before = self.ones if bit else self.zeros
        word = np.searchsorted(before, k.astype(np.uint32), "right") - 1
        rest = (k - before[word]).astype(np.uint64)
        left, at = self.high[word] if bit else ~self.high[word], np.zeros(len(k), np.uint64)
        for half in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(left & np.uint64((1 << half) - 1))
            step = (rest >= below) * np.uint64(half)
            rest -= (step > 0) * below
            left = left >> step
            at += step
        return word * 64 + at.astype(np.int64)

    def _low(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros((len(at), 8), np.uint8)
        out[:, :self.low.shape[1]] = self.low[at]
        return out.view(np.uint64).ravel()

    def get(self, at: np.ndarray) -> np.ndarray:
        """The numbers at these places."""
        return (self._select(at, 1) - at).astype(np.uint64) << self.low_bits | self._low(at)

    def find(self, values: np.ndarray, begin: np.ndarray | int = 0, end: np.ndarray | int = 2**62) -> np.ndarray:
        """The place of each value between ``begin`` and ``end``, or -1."""
        out = np.full(len(values), -1)
        high = (values >> self.low_bits).astype(np.int64)
        inside = np.flatnonzero(high < int(self.zeros[-1]) - 1)
        high, low = high[inside], values[inside] & ((np.uint64(1) << self.low_bits) - np.uint64(1))
        # The numbers with these high bits lie between two zeros.
        start = np.where(high > 0, self._select(np.maximum(high - 1, 0), 0) + 1 - high, 0)
        start = np.maximum(start, np.broadcast_to(begin, len(values))[inside])
        stop = np.minimum(self._select(high, 0) - high, np.broadcast_to(end, len(values))[inside])
        last = stop.copy()
        while len(open_ := np.flatnonzero(start < stop)):
            middle = (start[open_] + stop[open_]) // 2
            less = self._low(middle) < low[open_]
            start[open_] = np.where(less, middle + 1, start[open_])
            stop[open_] = np.where(less, stop[open_], middle)
        there = np.flatnonzero(start < last)
        there = there[self._low(start[there]) == low[there]]
        out[inside[there]] = start[there]
        return out


class Followers:
    """What follows each entry of a level: pointers to where its followers begin, and
    the followers, each added to the last one before its entry's."""

    def __init__(self, pointers: EliasFano, entries: EliasFano):
        self.pointers, self.entries = pointers, entries

    @staticmethod
    def pack(owner: np.ndarray, follower: np.ndarray, owners: int) -> dict[str, dict[str, np.ndarray]]:
        sizes = np.bincount(owner, minlength=owners)
        ends = np.cumsum(sizes)
        last = np.zeros(owners, np.uint64)
        last[sizes > 0] = follower[ends[sizes > 0] - 1]
        return {"pointers": EliasFano.pack(np.concatenate(([0], ends)).astype(np.uint64)),
                "entries": EliasFano.pack((np.cumsum(last) - last)[owner] + follower)}

    def sizes(self, owner: np.ndarray) -> np.ndarray:
        """How many followers each owner has."""
        return self.pointers.get(owner + 1) - self.pointers.get(owner)

    def find(self, owner: np.ndarray, follower: np.ndarray) -> np.ndarray:
        """The place of each follower of its owner, or -1; so too for owner -1."""
        out = np.full(len(owner), -1)
        known = np.flatnonzero(owner >= 0)
        begin, end = self.pointers.get(np.concatenate((owner[known], owner[known] + 1))).astype(np.int64).reshape(2, -1)
        some = np.flatnonzero(begin < end)
        known, begin, end = known[some], begin[some], end[some]
        base = np.zeros(len(known), np.uint64)
        base[begin > 0] = self.entries.get(begin[begin > 0] - 1)
        out[known] = self.entries.find(base + follower[known], begin, end)
        return out


def quantised(log10: np.ndarray) -> np.ndarray:
    return np.clip(np.round(-log10 * STEPS), 0, 65535).astype(np.uint16)


def restored(steps: np.ndarray) -> np.ndarray:
    """The numbers whose logarithms were quantised."""
    return 10.0 ** (steps / -STEPS)


def coded(values: np.ndarray) -> dict[str, np.ndarray]:
    """16-bit numbers, most of which are among a few: a byte for each, which numbers the
    ``COMMON`` most frequent ones, and the others with their places."""
    frequent = np.argsort(-np.bincount(values, minlength=1 << 16), kind="stable")
    codes = np.minimum(np.argsort(frequent), COMMON).astype(np.uint8)[values]
    places = np.flatnonzero(codes == COMMON)
    return {"codes": codes, "common": frequent[:COMMON].astype(np.uint16), "places": places.astype(np.uint32),
            "rare": values[places]}


def decoded(arrays: dict[str, np.ndarray], name: str, at: np.ndarray) -> np.ndarray:
    """The numbers at these places."""
    codes = arrays[f"{name}.codes"][at]
    out = np.append(arrays[f"{name}.common"], np.uint16(0))[codes]
    rare = np.flatnonzero(codes == COMMON)
    out[rare] = arrays[f"{name}.rare"][np.searchsorted(arrays[f"{name}.places"], at[rare].astype(np.uint32))]
    return out


def follower_hash(word: np.ndarray) -> np.ndarray:
    """32 bits of a word's hash, never 0."""
    return np.maximum(mixed(word) >> HALF, 1)


def pair_shard(word: np.ndarray, follower: np.ndarray, shards: int) -> np.ndarray:
    return (mixed(word + mixed(follower)) % np.uint64(shards)).astype(np.int64)


def tokens(text: bytes | None) -> np.ndarray:
    """The hashes of a text's words and its end."""
    return np.append(word_hashes(lowered(text)), EDGE)


def flat(arrays: dict, prefix: str = "") -> dict[str, np.ndarray]:
    """Nested arrays under joined names."""
    out = {}
    for name, value in arrays.items():
        out |= flat(value, f"{prefix}{name}.") if isinstance(value, dict) else {prefix + name: value}
    return out


def save(folder: str, name: str, arrays: dict) -> str:
    """Writes arrays to a new file that ``load`` can map into memory."""
    arrays = flat(arrays)
    row = pa.record_batch([pa.LargeListArray.from_arrays(pa.array([0, len(a)], pa.int64()), pa.array(a))
                           for a in arrays.values()], list(arrays))
    address, file = create(folder, name)
    with file, pa.ipc.new_file(file, row.schema) as out:
        out.write_batch(row)
    return address


def load(address: str) -> dict[str, np.ndarray]:
    row = pa.ipc.open_file(pa.memory_map(local_path(address))).get_batch(0)
    return {name: row.column(name).values.to_numpy() for name in row.schema.names}


def sequence(arrays: dict[str, np.ndarray], name: str) -> EliasFano:
    return EliasFano(*(arrays[f"{name}.{part}"] for part in ("low", "high", "ones", "zeros")))


def running_sums(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Counts as running sums, which take few bits each."""
    return EliasFano.pack(np.cumsum(np.append(0, counts)).astype(np.uint64))


def build_shard(word: np.ndarray, second: np.ndarray, third: np.ndarray, n: np.ndarray) -> dict:
    """The arrays of one shard from runs of three words and their counts.  Third 0: no word."""
    words, at = np.unique(word, return_inverse=True)
    pairs, at = np.unique(at.astype(np.uint64) << HALF | second, return_inverse=True)
    runs, at = np.unique(at.astype(np.uint64) << HALF | third, return_inverse=True)
    count, pair = np.bincount(at, n), (runs >> HALF).astype(np.int64)
    pair_count, first = np.bincount(pair, count), (pairs >> HALF).astype(np.int64)
    real = (runs & LOW_HALF) > 0
    runs, count, pair = runs[real], count[real], pair[real]
    return {
        "words": EliasFano.pack(words), "n": running_sums(np.bincount(first, pair_count)),
        "pairs": Followers.pack(first, pairs & LOW_HALF, len(words)),
        "runs": Followers.pack(pair, runs & LOW_HALF, len(pairs)),
        "pair_count": coded(quantised(np.log10((pair_count - DISCOUNT) / MOST))),
        "run_share": coded(quantised(np.log10((count - DISCOUNT) / pair_count[pair])))}


class Shard:
    """One memory-mapped shard."""

    def __init__(self, address: str):
        self.arrays = load(address)
        self.words = sequence(self.arrays, "words")
        self.pairs, self.runs = (Followers(sequence(self.arrays, f"{level}.pointers"), sequence(self.arrays, f"{level}.entries"))
                                 for level in ("pairs", "runs"))

    def followed(self) -> pa.RecordBatch:
        """Its words with how often and by how many words each is followed."""
        at = np.arange(len(self.words.low))
        n = np.diff(sequence(self.arrays, "n").get(np.append(at, len(at))))
        return pa.record_batch([pa.array(values.view(np.int64)) for values in (self.words.get(at), n, self.pairs.sizes(at))],
                               ["word", "n", "kinds"])

    def pair(self, word: np.ndarray, follower: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each pair's place (-1: unknown), its count less the discount, and the part
        that it leaves to the shorter context."""
        place = self.pairs.find(self.words.find(word), follower)
        count, left = np.zeros(len(place)), np.ones(len(place))
        known = place >= 0
        count[known] = restored(decoded(self.arrays, "pair_count", place[known])) * MOST
        left[known] = DISCOUNT * self.runs.sizes(place[known]) / (count[known] + DISCOUNT)
        return place, count, left

    def share(self, pair: np.ndarray, follower: np.ndarray) -> np.ndarray:
        """The share that a word has by itself of what follows a pair."""
        place = self.runs.find(pair, follower)
        out = np.zeros(len(place))
        out[place >= 0] = restored(decoded(self.arrays, "run_share", place[place >= 0]))
        return out


class Model:
    """The files of a model, each mapped when first asked for."""

    def __init__(self, model: dict):
        self.model, self.open = model, {}

    def shard(self, kind: str, number: int):
        if (kind, number) not in self.open:
            address = self.model[kind].get(number)
            self.open[kind, number] = address and (Shard if kind == "pairs" else load)(address)
        return self.open[kind, number]

    def words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each word occurs, and by how many words it is followed."""
        out = np.zeros((2, len(words)), np.int64)
        number = words % np.uint64(self.model["word_shards"])
        for s in np.unique(number).tolist():
            if arrays := self.shard("words", s):
                some = np.flatnonzero(number == s)
                place = sequence(arrays, "words").find(words[some])
                some, place = some[place >= 0], place[place >= 0]
                out[:, some] = [sums.get(place + 1) - sums.get(place) for sums in
                                (sequence(arrays, "n"), sequence(arrays, "kinds"))]
        return out[0], out[1]

    def score(self, token: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token of some texts: whether it is known, and log10 of its
        probability alone and after the two tokens before."""
        words, word = np.unique(token, return_inverse=True)
        size, edge = len(words), np.searchsorted(words, EDGE)
        count, kinds = self.words(words)
        alone = (count + 0.5) / (self.model["tokens"] + 0.5 * (self.model["distinct"] + 1))
        follower = follower_hash(words)
        pairs, pair = np.unique(np.append(edge, word[:-1]) * size + word, return_inverse=True)
        # Pairs in the order of their shards, and runs of three in that of their pairs.
        shard = pair_shard(words[pairs // size], follower[pairs % size], self.model["shards"])
        order = np.argsort(shard, kind="stable")
        pair = np.argsort(order)[pair]
        first, second, shard = pairs[order] // size, pairs[order] % size, shard[order]
        inner = np.flatnonzero(word != edge)
        runs, run = np.unique(pair[inner] * size + word[inner + 1], return_inverse=True)
        starts = np.flatnonzero(np.diff(shard, prepend=-1))
        place, seen, left = np.full(len(pairs), -1), np.zeros(len(pairs)), np.ones(len(pairs))
        share = np.zeros(len(runs))
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(pairs)], strict=True):
            if trie := self.shard("pairs", int(shard[a])):
                place[a:b], seen[a:b], left[a:b] = trie.pair(words[first[a:b]], follower[second[a:b]])
                c, d = np.searchsorted(runs, (a * size, b * size))
                share[c:d] = trie.share(place[runs[c:d] // size], follower[runs[c:d] % size])
        known = count[first] > 0
        total = np.maximum(count[first], 1)
        after_one = np.where(known, seen / total + DISCOUNT * kinds[first] / total * alone[second], alone[second])
        after = after_one[pair]
        after[inner + 1] = share[run] + left[pair[inner]] * after[inner + 1]
        return count[word] > 0, np.log10(alone)[word], np.log10(after)


def bits_of(counts: np.ndarray) -> bytes:
    """Counts above 0, mostly 1, as a bit string: each a one and zeros, and a last one."""
    ends = np.cumsum(counts)
    bits = np.zeros(ends[-1] + 1, bool)
    bits[0], bits[ends] = True, True
    return np.packbits(bits).tobytes()


def counts_in(bits: list[bytes]) -> np.ndarray:
    """The counts of several bit strings."""
    return np.concatenate([np.diff(np.flatnonzero(np.unpackbits(np.frombuffer(b, np.uint8)))) for b in bits])


def count_runs(texts: DataFrame, shards: int) -> DataFrame:
    """Runs of three words and their counts, one row for each shard and part of a task.
    A row holds a small trie: its words, how many followers each has, those, and so on, with
    all counts as ``bits_of`` writes them."""
    names = ["words", "seconds_each", "seconds", "thirds_each", "thirds", "n"]

    def counted(token: np.ndarray) -> pa.RecordBatch:
        words, word = np.unique(token, return_inverse=True)
        follower = follower_hash(words)
        before = np.append(np.searchsorted(words, EDGE), word[:-1])
        pairs, pair = np.unique(before.astype(np.uint64) << HALF | follower[word], return_inverse=True)
        shard = pair_shard(words[pairs >> HALF], pairs & LOW_HALF, shards)
        order = np.argsort(shard, kind="stable")
        pair, pairs, shard = np.argsort(order)[pair], pairs[order], shard[order]
        third = np.where(token == EDGE, 0, np.append(follower[word[1:]], np.uint64(0)))
        runs, n = np.unique(pair.astype(np.uint64) << HALF | third, return_counts=True)
        thirds_each = np.bincount((runs >> HALF).astype(np.int64))
        starts = np.flatnonzero(np.diff(shard, prepend=-1))
        rows = {name: [] for name in names}
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(pairs)], strict=True):
            c, d = np.searchsorted(runs, np.array([a, b], np.uint64) << HALF)
            first, each = np.unique(pairs[a:b] >> HALF, return_counts=True)
            for name, part in zip(names, (words[first].tobytes(), bits_of(each), pairs[a:b].astype(np.uint32).tobytes(),
                                          bits_of(thirds_each[a:b]), runs[c:d].astype(np.uint32).tobytes(),
                                          bits_of(n[c:d])), strict=True):
                rows[name].append(part)
        return pa.record_batch([pa.array(shard[starts], pa.int64()), *(pa.array(v, pa.binary()) for v in rows.values())],
                               ["shard", *names])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, token, _ in gathered(batches, COUNTED):
            yield counted(token)

    return map_batches(texts, count, "shard long, " + ", ".join(f"{name} binary" for name in names))


def gathered(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """The first column, the tokens of all texts in the last, and their numbers, for as
    many rows at a time as have about ``most`` tokens."""
    keys, held, size = [], [], 0
    for batch in batches:
        keys.append(batch.column(0))
        held += [tokens(text) for text in utf8(batch.column(batch.num_columns - 1))]
        size += sum(map(len, held[len(held) - batch.num_rows:]))
        if size >= most:
            yield pa.concat_arrays(keys), np.concatenate(held), np.array([len(t) for t in held])
            keys, held, size = [], [], 0
    if held:
        yield pa.concat_arrays(keys), np.concatenate(held), np.array([len(t) for t in held])


def fit(texts: DataFrame) -> dict:
    """Builds the tries of a column of texts; returns their files and totals."""
    size = texts.agg(F.sum(F.octet_length(texts.columns[0]))).first()[0] or 0
    shards, folder = 1 + size // SHARD_BYTES, run_folder(texts.sparkSession, "ngram-trie")

    def build(group: pa.Table) -> pa.Table:
        part = lambda name, kind=np.uint32: np.frombuffer(b"".join(group[name].to_pylist()), kind)
        counts = lambda name: counts_in(group[name].to_pylist())
        thirds_each = counts("thirds_each")
        arrays = build_shard(np.repeat(np.repeat(part("words", np.uint64), counts("seconds_each")), thirds_each),
                             np.repeat(part("seconds"), thirds_each), part("thirds"), counts("n"))
        number = group["shard"][0].as_py()
        return pa.table({"shard": pa.array([number], pa.int64()), "file": [save(folder, f"pairs.{number}", arrays)]})

    def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                yield Shard(file).followed()

    def build_words(group: pa.Table) -> pa.Table:
        words, at = np.unique(group["word"].to_numpy().view(np.uint64), return_inverse=True)
        number = group["shard"][0].as_py()
        n, kinds = (np.bincount(at, group[name].to_numpy()) for name in ("n", "kinds"))
        file = save(folder, f"words.{number}", {"words": EliasFano.pack(words), "n": running_sums(n),
                                                "kinds": running_sums(kinds)})
        return pa.table({"shard": pa.array([number], pa.int64()), "file": [file],
                         "tokens": pa.array([int(n.sum())], pa.int64()), "distinct": pa.array([len(words)], pa.int64())})

    built = store(count_runs(texts, shards).groupBy("shard")
                  .applyInArrow(build, "shard long, file string"), "ngram-shards")
    word_shards = 1 + size // WORD_BYTES
    # The remainder of the hash as an unsigned number.
    number = F.expr(f"cast((cast(word AS decimal(20, 0)) + if(word < 0, 18446744073709551616BD, 0BD)) % {word_shards} AS long)")
    words = (map_batches(built.select("file"), followed, "word long, n long, kinds long")
             .select("word", "n", "kinds", number.alias("shard")).groupBy("shard")
             .applyInArrow(build_words, "shard long, file string, tokens long, distinct long").collect())
    return {"pairs": {r["shard"]: r["file"] for r in built.collect()},
            "words": {r["shard"]: r["file"] for r in words}, "shards": shards, "word_shards": word_shards,
            "tokens": sum(r["tokens"] for r in words), "distinct": sum(r["distinct"] for r in words)}


def score_texts(docs: DataFrame, model: dict) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = Model(model)
        for ids, token, sizes in gathered(batches, SCORED):
            starts = np.cumsum(sizes) - sizes
            known, alone, after = (np.add.reduceat(x, starts) for x in map(np.asarray, files.score(token)))
            yield pa.record_batch([ids, pa.array(sizes), pa.array(known.astype(np.int64)), pa.array(alone), pa.array(after)],
                                  ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), score,
                       "doc_id long, n_tokens long, n_known long, base_score double, score double")


def document_scores(docs: DataFrame) -> DataFrame:
    """Scores of all documents, learned from those outside the held-out fifth."""
    fold = held_out(F.col("doc_id"), 5, 1)
    model = fit(docs.filter(~fold).select("text"))
    return score_texts(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 5, 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model["tokens"]).cast("long").alias("train_tokens"), "base_score", "score")
