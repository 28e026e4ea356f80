"""Brute-force reference implementations of the exact operators. Each takes texts keyed by id."""

import hashlib
import re
import struct
import zlib
from collections import Counter
from itertools import groupby

import xxhash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def find_repeated_passages(texts, length=50):
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [data[i : i + length] for i in range(len(data) - length + 1)]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + length] = b"\1" * length
        seen.update(windows)
        deduplicated = bytes(
            byte for byte, removed in zip(data, duplicate_mask) if not removed
        )
        num_spans = sum(removed for removed, _ in groupby(duplicate_mask))
        result[doc_id] = (
            len(data),
            sum(duplicate_mask),
            num_spans,
            sha256(deduplicated),
        )
    return result


def tokenize_into_chunks(texts, tokenizer, max_tokens=4096):
    result = {}
    for doc_id, text in texts.items():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            chunk = token_ids[start : start + max_tokens]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            result[doc_id, chunk_index] = (start, len(chunk), checksum)
    return result


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(fingerprints, max_distance=3):
    components = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in components else [root_id]
        while stack:
            components[current_id := stack.pop()] = root_id
            for other_id, other_hash in fingerprints.items():
                hamming_distance = (
                    (other_hash ^ fingerprints[current_id]) % 2**64
                ).bit_count()
                if hamming_distance <= max_distance and other_id not in components:
                    components[other_id] = root_id
                    stack.append(other_id)
    return components


def find_near_duplicates(texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    return {
        n: (f"{fingerprints[n]:016x}", root_id)
        for n, root_id in find_connected_components(fingerprints).items()
    }


def exact_duplicates(texts):
    normalised = {
        n: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for n, text in texts.items()
    }
    min_ids = {text: n for n, text in sorted(normalised.items(), reverse=True)}
    counts = Counter(normalised.values())
    return {
        n: (min_ids[t], counts[t], min_ids[t] == n, sha256(t.encode()))
        for n, t in normalised.items()
    }


def deduplicate_lines(texts, window_size=3):
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, duplicate_indices = text.split("\n") if text else [], set()
        for start in range(len(lines) - window_size + 1):
            window = tuple(lines[start : start + window_size])
            if window in seen and "".join(window).strip(" \t\r"):
                duplicate_indices.update(range(start, start + window_size))
            seen.add(window)
        deduplicated = "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
        result[doc_id] = (len(lines), len(duplicate_indices), deduplicated)
    return result


def split_lowercase_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def benchmark_overlap(texts, items, length=10):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_lowercase_words(text)
        for start in range(max(len(words) - length + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + length]), set()
            ).add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    result = {}
    for doc_id, text in texts.items():
        words = split_lowercase_words(text)
        hit_indices = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    hit_indices.update(range(start, start + size))
                    item_ids |= item_ids_by_ngram[ngram] - {None}
        encoded_ids = ",".join(sorted(map(str, item_ids))).encode()
        result[doc_id] = (
            len(words),
            len(hit_indices),
            len(item_ids),
            sha256(encoded_ids),
            bool(hit_indices),
        )
    return result
