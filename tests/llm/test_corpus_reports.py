"""Token alignment, benchmark passages and the filter audit, against plain versions on small invented texts."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from strata.llm import alignment, decontamination, filter_audit

SCHEMA = "doc_id long, text string, source string, digest string, items string"


def table(spark, texts, sources=("x",)):
    # The last two columns have the names that results use.
    return spark.createDataFrame([(i, t, sources[i % len(sources)], None, "x") for i, t in enumerate(texts)], SCHEMA)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte = {chr(i): i for i in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    byte |= {chr(256 + n): i for n, i in enumerate(i for i in range(256) if i not in byte.values())}

    def spans(tokens):
        at, out = 0, []
        for token, data in tokens:
            out.append((token, at, at + len(data)))
            at += len(data)
        return out

    def groups(text):
        x = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        y = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text) for p in [b.id_to_piece(i)]]
        if not text or any(b"".join(d for _, d in side) != (" " + text).encode() for side in (x, y)):
            return [], [], [], []
        x, y = spans(x), spans(y)
        links = [(i, j) for i, s, e in x for j, t, f in y if s < f and t < e]
        ends = sorted({e for _, _, e in x} & {f for _, _, f in y})
        parts = [tuple(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (x, y)) for start, end in zip([0, *ends], ends, strict=False)]
        return x, y, parts, links

    found = [groups(text or "") for text in texts]
    counts = Counter(link for *_, links in found for link in links)
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    return [
        (
            len(x),
            len(y),
            len(parts),
            len(links),
            sum(counts[link] == highest[link[1]] for link in links),
            sum(counts[link] for link in links),
            sha(";".join("|".join(p) for p in parts)) if parts else "",
        )
        for x, y, parts, links in found
    ]


@pytest.mark.parametrize("at_once", [alignment.PAIRS_AT_ONCE, 40])
def test_alignment_equals_plain_version(spark, monkeypatch, at_once):
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", at_once)
    draw = random.Random(4)
    words = ["street", "<|endoftext|>", "<s>", "étude", "▁", "日本語", "🙂", "\n\n", "  ", "don't", "<0x0A>", "x1234", "\x00", "\t"]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 12))) for _ in range(60)]
    texts += [None, "", " ", "a" * 3000, texts[0], texts[0], texts[3], "日本" * 700]
    folder = os.environ["TOKENIZER_DIR"]
    rows = alignment.align(table(spark, texts), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").collect()
    assert [tuple(r)[1:] for r in sorted(rows)] == plain_alignment(texts)
    assert alignment.align(table(spark, []), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").count() == 0


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_passages(texts, items, width=10):
    cut = [(i, [w[n : n + width] for n in range(max(1, len(w) - width + 1))]) for i, t in items if (w := plain_words(t))]
    out = []
    for words in map(plain_words, texts):
        hit, met = set(), set()
        for item, wanted in cut:
            for window in wanted:
                for n in range(len(words) - len(window) + 1):
                    if words[n : n + len(window)] == window:
                        hit |= set(range(n, n + len(window)))
                        met |= {str(item)} - {"None"}
        out.append((len(words), len(hit), len(met), sha(",".join(sorted(met))), bool(hit)))
    return out


@pytest.mark.parametrize("at_once", [decontamination.WINDOWS_AT_ONCE, 30])
def test_passages_equal_plain_version(spark, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", at_once)
    draw = random.Random(8)
    words = ["Red", "blue", "GREEN", "été", "x1", "日本"]
    items = [(i, " ".join(draw.choices(words, k=draw.choice([3, 9, 10, 14, 25])))) for i in range(12)]
    items += [(None, "no item has this"), (3, "another text of item three"), (20, None), (21, "?!"), (22, items[4][1])]
    marks = [" ", ", ", "\n", " - "]
    texts = []
    for _ in range(80):
        near = [items[draw.randrange(12)][1].swapcase() if draw.random() < 0.3 else draw.choice(words) for _ in range(12)]
        texts.append("".join(w + draw.choice(marks) for w in " ".join(near).split()))
    texts += [None, "", "...", "so no item has this, or has it", items[3][1]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_passages(table(spark, texts), benchmark)
    assert [tuple(r)[1:] for r in sorted(decontamination.summarise(found).collect())] == plain_passages(texts, items)
    assert decontamination.find_passages(table(spark, texts), benchmark.limit(0)).where("size(spans) > 0").count() == 0
    assert decontamination.find_passages(table(spark, []), benchmark).count() == 0


def test_passages_are_cut_out_and_test_texts_dropped(spark):
    benchmark = spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")], "item_id long, text string")
    passage = "Öne of many: ONE two, three four five six seven eight nine ten! eleven. "
    texts = ["é🙂 " + "word " * 20 + passage + "The end.", passage, None, "one two three"]
    docs = table(spark, texts)
    clean = decontamination.decontaminate(decontamination.find_passages(docs, benchmark))
    assert clean.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in clean.collect()} == {0: "é🙂 " + "word " * 20 + "Öne of many: . The end.", 2: None, 3: "one two three"}


def plain_audit(rows, labels):
    """Counts of every step, with the filters written out for single texts."""

    def fails(i, text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        checks = [
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            bool(re.search("[#$%&*|]", text)),
            i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in rows),
        ]
        return {letter for letter, failed in zip("ABCDE", checks, strict=True) if failed}

    judged = [(source or "", fails(i, text or ""), *labels.get(i, (0, 0))) for i, text, source in rows]
    out = {}
    for part in {j[0] for j in judged}:
        own = [j[1:] for j in judged if j[0] == part]
        shapley = Counter()
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [j for j in left if letter in j[0]]
                left = [j for j in left if letter not in j[0]]
                failing = [j for j in own if letter in j[0]]
                shapley[letter] += len(gone)
                alone = sum(j[0] == {letter} for j in own)
                out[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), alone, sum(j[1] for j in gone), sum(j[2] for j in gone)]
        for (own_part, order, step), counts in out.items():
            if own_part == part:
                counts.append(shapley[order[step - 1]])
    return out


def test_filter_audit_equals_plain_version(spark):
    draw = random.Random(2)
    texts = [None, "", "Short #1", "many words " * 300, " ".join(f"w{i}" for i in range(250)), "LOUD " * 120 + " ".join(f"v{i}" for i in range(150))]
    rows = [(i, draw.choice(texts), draw.choice(["web", "books", None, ""])) for i in range(120)]
    rows += [(None, "", "web"), (5, rows[5][1], "web"), (200, " one\x0btwo " * 200 + "$", "web")]
    labels = {i: (draw.randrange(2), draw.randrange(2)) for i in range(0, 120, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'x' AS mask", "'x' AS part")
    known = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(None, 1, 1), (7, None, None)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit(docs, known).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in found} == plain_audit(rows, labels)
    assert len(found) == 3 * 600
    assert filter_audit.audit(docs.limit(0), known).count() == 0
