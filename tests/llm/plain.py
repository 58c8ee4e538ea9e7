"""Plain single-process versions of what the corpus operators compute, written from their
definitions, for comparison on small inputs."""

import math
import re
from collections import Counter, defaultdict
from itertools import permutations

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def duplicates(rows):
    """doc_id -> (keep_id, group_size) for rows of (doc_id, text) with distinct ids."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return {d: (max(ids), len(ids)) for ids in groups.values() for d in ids}


def fingerprint(text):
    words = WORD.findall(lower(text or ""))
    if not words:
        return "0" * 16
    shingles = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return f"{value:016x}"


def near_groups(prints, most_bits=2):
    """doc_id -> smallest id reachable, for doc_id -> fingerprint in hexadecimal."""
    ids = sorted(prints)
    root = {d: d for d in ids}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if (int(prints[a], 16) ^ int(prints[b], 16)).bit_count() <= most_bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: find(d) for d in ids}


def quality(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)"""
    words = WORD.findall(text or "")
    windows = defaultdict(list)
    for i in range(len(words) - 4):
        windows[tuple(words[i: i + 5])].append(i)
    covered = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))


def phrases(text):
    """(n_words, n_base, first_word, last_word, base_labels)"""
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    found = []
    for phrase, label in (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")):
        parts = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i: i + len(parts)] == parts]
    places = [i for i, _ in found]
    return (len(words), len(found), min(places, default=None), max(places, default=None),
            ",".join(sorted({x for _, x in found})))


def base_scores(texts, training):
    """[(n_tokens, n_known, train_tokens, base_score)] for each text."""
    def tokens(text):
        return [*WORD.findall(lower(text or "")), None]

    counts = Counter(t for text in training for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    return [(len(ts), sum(counts[t] > 0 for t in ts), n,
             sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in ts)) for ts in map(tokens, texts)]


def shares(sizes):
    """source -> target for source -> size, by sharing the excess again until none is left."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        free = [s for s in order if s not in full]
        target = {s: 3.0 * sizes[s] for s in full} | {
            s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if target[s] > 3 * sizes[s] + 1e-9}
        if not above:
            return target
        full |= above


def filter_effects(rows, labels):
    """(part, order, step) -> (kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley) for
    rows of (doc_id, text, source) and labels doc_id -> (quality, toxic), by running every order."""
    first = {}
    for doc_id, text, _ in sorted(rows):
        first.setdefault(text or "", doc_id)
    parts = defaultdict(dict)
    for doc_id, text, source in rows:
        text = text or ""
        words = WORD.findall(text)
        parts[source or ""][doc_id] = {name for name, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < doc_id}.items() if fails}
    result = {}
    for part, failed in parts.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = set(failed)
            for step, name in enumerate(order, 1):
                failing = {d for d in failed if name in failed[d]}
                gone = left & failing
                result[part, "".join(order), step] = [
                    len(left - gone), len(gone), len(failing - left), sum(f == {name} for f in failed.values()),
                    sum(labels.get(d, (0, 0))[0] == 1 for d in gone), sum(labels.get(d, (0, 0))[1] == 1 for d in gone)]
                left -= gone
                shapley[name] += len(gone)
        for (p, order, step), values in result.items():
            if p == part:
                values.append(shapley[order[step - 1]])
    return result


def vector_codes(rows, parts, entries, rounds):
    """vec_id -> (code, error) and the codebooks, for rows of (vec_id, vector)."""
    width = len(rows[0][1]) // parts
    cut = {i: [tuple(math.floor(256 * x) for x in v[p * width: (p + 1) * width]) for p in range(parts)]
           for i, v in rows}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in cut.values():
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [tuple(sum(c) // len(members[k]) for c in zip(*members[k])) if k in members else entry
                        for k, entry in enumerate(book)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(e for e, _ in f)) for i, f in found.items()}, books
