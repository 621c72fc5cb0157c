"""Single-machine reference implementations used to verify the operators."""

import base64
import hashlib
import re
from collections import defaultdict
from pathlib import Path

import tiktoken

from filmloom.llm.byte_pairs import SPLIT_PATTERN


def sha256(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def lower_ascii(text):
    return text.encode().lower().decode()


def reference_letter_runs(text):
    return re.findall("[a-zÀ-ÿ]+", lower_ascii(text or ""))


def reference_spelling_groups(counts, min_length=7, min_count=2, min_ratio=10):
    """Group spelling variants by trying every single-character substitution and deletion."""
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    replacements = {"", *"".join(words)}
    neighbours = defaultdict(set)
    for word in words:
        candidates = (
            word[:i] + char + word[i + 1 :]
            for i in range(len(word))
            for char in replacements
        )
        for candidate in candidates:
            if candidate in words and candidate != word:
                neighbours[word].add(candidate)
                neighbours[candidate].add(word)

    corrections = {}
    for word, variants in neighbours.items():
        most_frequent = min(variants, key=lambda variant: (-words[variant], variant))
        if words[most_frequent] >= min_ratio * words[word]:
            corrections[word] = most_frequent

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            words.get(corrections.get(word)),
        )
        for word, n in words.items()
    ]


def reference_leaf_hash(row):
    return sha256(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _build_merkle_tree(digests, fan_out):
    """Return the Merkle root and each leaf's proof: its (left, right) sibling hashes per level."""
    if len(digests) == 1:
        return digests[0], [[]]
    groups = [digests[i : i + fan_out] for i in range(0, len(digests), fan_out)]
    root, parent_proofs = _build_merkle_tree(
        [sha256(*group) for group in groups], fan_out
    )
    proofs = [
        [("".join(group[:i]), "".join(group[i + 1 :])), *parent_proof]
        for group, parent_proof in zip(groups, parent_proofs)
        for i in range(len(group))
    ]
    return root, proofs


def reference_proofs(rows, fan_out=8):
    """Return (doc_id, leaf, subroot, root, steps) for each (doc_id, source, lang, n_chars, text) row."""
    shards = defaultdict(list)
    for row in rows:
        shards[row[2] is not None, (row[2] or "").encode()].append(
            (row[0], reference_leaf_hash(row))
        )
    sorted_shards = [
        sorted(leaves, key=lambda leaf: (leaf[0] is not None, leaf[0] or 0, leaf[1]))
        for _, leaves in sorted(shards.items())
    ]
    trees = [
        _build_merkle_tree([digest for _, digest in leaves], fan_out)
        for leaves in sorted_shards
    ]
    root, shard_proofs = _build_merkle_tree([subroot for subroot, _ in trees], fan_out)
    return [
        (*leaf, subroot, root, leaf_proof + shard_proof)
        for leaves, (subroot, leaf_proofs), shard_proof in zip(
            sorted_shards, trees, shard_proofs
        )
        for leaf, leaf_proof in zip(leaves, leaf_proofs)
    ]


def reference_root_from_proof(digest, steps):
    for left, right in steps:
        digest = sha256(left, digest, right)
    return digest


def load_tiktoken_encoder(path, pattern=SPLIT_PATTERN):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
