import random
import re

from tables import bag, save_texts

from shelfwise.llm import quality

BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def base_of(text):
    """The counts by a plain loop over the text."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(inside), len(words) < 20 or 100 * len(inside) > 30 * len(words)


def prose(seed, n=120):
    """Made-up English with common words in their usual share."""
    draw = random.Random(seed)
    return " ".join(draw.choice(["the", "of", "and", "to", "in", "a", "cat", "house", "river", "morning", "stone", "winter", "letter", "walked"]) for _ in range(n)) + "."


def test_base_counts_equal_plain_loops(spark, tmp_path):
    draw = random.Random(5)
    texts = [None, "", " \t\n", "one", "a b\u00a0c \x0bd\x0ce\x1cf", "x\nx\n \n \nx ", "# $ % 🙂&| <tag>"] + [" ".join(draw.choice("ab") for _ in range(n)) for n in (7, 8, 9, 16, 17, 30, 60)]
    texts += [prose(1), prose(1) + "\n" + prose(1), prose(2, 40) + "\r\n" + prose(3, 60) + " " + prose(2, 12)]
    got = bag(quality.document_quality(spark, save_texts(spark, tmp_path, texts)), "doc_id", *BASE)
    assert set(got) == {(i, *base_of(t)) for i, t in enumerate(texts)}


def test_prose_is_kept_and_noise_is_not(spark, tmp_path):
    draw = random.Random(7)
    noise = ["".join(draw.choice("#$%&*0123456789=<>|{} ") for _ in range(2500)) for _ in range(5)]
    texts = [prose(i) for i in range(60)] + noise
    kept = {r.doc_id: r.kept for r in quality.document_quality(spark, save_texts(spark, tmp_path, texts)).collect()}
    assert all(kept[i] for i in range(60)) and not any(kept[60 + i] for i in range(5))


def test_short_noise_and_tables_are_not_kept(spark, tmp_path):
    draw = random.Random(9)
    noise = [" ".join("".join(draw.choice("#$%&*=<>|{}ab") for _ in range(6)) for _ in range(30)) for _ in range(3)]  # made up
    names = lambda: "".join(draw.choice("aeinorstl") for _ in range(6))
    tables = [" ".join(f"{names()} {names()} |" for _ in range(60)) for _ in range(3)]
    texts = [prose(i) for i in range(60)] + [prose(100 + i, 30) for i in range(20)] + noise + tables
    kept = {r.doc_id: r.kept for r in quality.document_quality(spark, save_texts(spark, tmp_path, texts)).collect()}
    assert all(kept[i] for i in range(80)) and not any(kept[i] for i in range(80, 86))


def test_empty_table(spark, tmp_path):
    assert quality.document_quality(spark, save_texts(spark, tmp_path, [])).count() == 0
