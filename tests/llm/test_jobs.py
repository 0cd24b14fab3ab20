"""What the jobs return over whole tables, against plain versions of the same columns."""

import hashlib
import re
import zlib
from array import array

import pytest
import xxhash
from tokenizers import Tokenizer

from webtraffic.llm import jobs, tokens


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, tables_dir):
    rows = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def held_out(doc_id, folds, fold):
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def test_fingerprints_and_groups(spark, tables_dir, texts):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    group = {doc_id: doc_id for doc_id in prints}
    changed = True
    while changed:
        smallest = {
            a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints
        }
        changed, group = smallest != group, smallest
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_duplicates(spark, tables_dir).collect()}
    assert got == {d: (f"{prints[d]:016x}", group[d]) for d in prints}


def test_benchmark_digests(spark, tables_dir, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text or ""))

    windows = {}
    for item in spark.read.parquet(f"{tables_dir}/benchmark.parquet").collect():
        own = words(item.text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(str(item.item_id))
    lengths = {len(w) for w in windows}
    want = {}
    for doc_id, text in texts.items():
        own, hit, items = words(text), set(), set()
        for n in lengths:
            for i in range(len(own) - n + 1):
                if found := windows.get(tuple(own[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        want[doc_id] = (len(own), len(hit), len(items), digest, bool(hit))
    columns = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    got = {r.doc_id: tuple(r[c] for c in columns) for r in jobs.find_benchmark_text(spark, tables_dir).collect()}
    assert got == want and any(w[4] for w in want.values())


def test_packed_pieces_carry_checksums_of_their_ids(spark, tables_dir, texts):
    encoder = Tokenizer.from_file(tokens.default_vocabulary())
    ids = {d: [*encoder.encode(t, add_special_tokens=False).ids, 1] for d, t in texts.items()}
    pieces, covered = jobs.pack(spark, tables_dir).collect(), dict.fromkeys(texts, 0)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == covered[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        covered[p.doc_id] += p.length
        assert p.ids_crc32 == zlib.crc32(array("I", ids[p.doc_id][p.start : p.start + p.length]).tobytes())
    assert covered == {d: len(i) for d, i in ids.items()}


def test_shards_name_sizes_and_places(spark, tables_dir, texts):
    rows, slots = jobs.shard(spark, tables_dir).collect(), {}
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == {
        (d, len(t.encode()) + 8, zlib.crc32(t.encode())) for d, t in texts.items()
    }
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(24))


def test_models_name_their_held_out_documents(spark, tables_dir, texts):
    scored = jobs.score_quality(spark, tables_dir).collect()
    assert {r.doc_id: r.held_out for r in scored} == {d: held_out(d, 5, 0) for d in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scored)
    read = jobs.identify_language(spark, tables_dir).collect()
    assert {r.doc_id: r.held_out for r in read} == {d: held_out(d, 3, 1) for d in texts}
    assert all(0 <= r.score <= 1 and r.lang_pred for r in read)
