"""Plain Python versions of the corpus operators: every row against every row, no index."""

import hashlib
from collections import defaultdict

import xxhash

LOWER = {i: i + 32 for i in range(65, 91)}


def exact(rows):
    """doc_id -> (keep_id, group_size, kept, digest)."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    return {
        doc_id: (max(ids), len(ids), doc_id == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    }


def simhash(text):
    words = [w for w in (text or "").translate(LOWER).encode().split()]
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(gram, seed=42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near(rows):
    """doc_id -> (fingerprint in hex, component_id), by comparing all pairs."""
    prints = {doc_id: simhash(text) for doc_id, text in rows}
    root = {doc_id: doc_id for doc_id in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 3:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {doc_id: (f"{prints[doc_id]:016x}", find(doc_id)) for doc_id in prints}


def benchmark_words(text):
    import re

    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def contamination(rows, items, window=10):
    """doc_id -> (number of words, hit word positions, sorted item ids)."""
    phrases = defaultdict(set)
    for item, text in items:
        words = benchmark_words(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            phrases[tuple(words[start : start + window])].add(str(item))
    lengths = {len(phrase) for phrase in phrases}
    out = {}
    for doc_id, text in rows:
        words, hit, found = benchmark_words(text), set(), set()
        for start in range(len(words)):
            for length in lengths:
                phrase = tuple(words[start : start + length])
                if len(phrase) == length and phrase in phrases:
                    hit |= set(range(start, start + length))
                    found |= phrases[phrase]
        out[doc_id] = (len(words), hit, sorted(found))
    return out


def repeated_words(rows, window=50):
    """doc_id -> (number of words, number removed, digest of the kept words)."""
    first = {}
    split = {doc_id: (text or "").encode().split() for doc_id, text in rows}
    for doc_id in sorted(split):
        words = split[doc_id]
        for start in range(len(words) - window + 1):
            first.setdefault(hashlib.sha1(b" ".join(words[start : start + window])).digest(), doc_id)
    out = {}
    for doc_id, words in split.items():
        gone = [False] * len(words)
        for start in range(len(words) - window + 1):
            if first[hashlib.sha1(b" ".join(words[start : start + window])).digest()] < doc_id:
                gone[start : start + window] = [True] * window
        kept = b" ".join(word for word, out_ in zip(words, gone) if not out_)
        out[doc_id] = (len(words), sum(gone), hashlib.sha256(kept).hexdigest())
    return out
