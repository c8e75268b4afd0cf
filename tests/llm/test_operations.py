"""Each operation against a plain statement of its rules, on rows built here, odd ones included."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pinwheel.llm import components, language, licenses, near_duplicates, packing, passages, pieces, quality, text, token_files, tokens, vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, n_words long, kept string, component_id string"


def prose(rng, n, words="the of and river stone walks under every quiet morning light bridge carries seven boats slowly home".split()):
    return " ".join(rng.choice(words) + rng.choice(["", "", "s", "ing", "ed"]) for _ in range(n))


def odd_documents():
    """Invented texts with copies, near copies, a shared passage, repeated rows, NULLs and columns named like results."""
    rng = random.Random(5)
    base, passage = [prose(rng, 80) for _ in range(6)], prose(rng, 45)
    texts = base + [base[0], base[1].upper(), base[2].replace("river", "lake", 1), base[3] + " " + passage, prose(rng, 30) + "\n" + passage + "\n" + prose(rng, 30)]
    texts += [None, "", " \n\t ", "one", "a b c", "...", "\0 x\x1cy é 語 🙂", "same " * 60, base[4] + "\n" + base[4], prose(rng, 9000), "Released under the MIT License.\n" + base[5]]
    rows = [(i, text, "en" if i % 4 else None, 1, "x", "y") for i, text in enumerate(texts)]
    return rows + [rows[0], (None, base[0], None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA).repartition(3)


def result(df):
    return {row["doc_id"]: row for row in df.collect() if row["doc_id"] is not None}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 112)] + [(7, i) for i in range(8, 30)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "x long, y long"), spark).collect()}
    assert found == {i: 100 for i in range(101, 113)} | {i: 7 for i in range(8, 30)}
    assert components.connected_components(spark.createDataFrame([], "x long, y long"), spark).count() == 0


def test_near_duplicates(spark, documents):
    def shingles(text):
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}

    sets = {i: shingles(text) for i, text, *_ in odd_documents() if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sorted(sets), 2):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates.near_duplicate_groups(documents, spark)
    assert rows.count() == documents.count()
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in result(rows).items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_in_a_row_of_edits_stay_together(spark):
    """40 invented texts, each edited seven times in a row: neighbours share 87 percent, but the first and last version little."""
    rng, rows = random.Random(2), []
    for family in range(40):
        words = [f"{family}w{i}" for i in range(300)]
        for version in range(8):
            rows.append((8 * family + version, " ".join(words)))
            for at in rng.sample(range(0, 300, 5), 4):
                words[at] = f"{family}s{version}a{at}"
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), spark)
    assert {i: r.component_id for i, r in result(groups).items()} == {i: i // 8 * 8 for i in range(320)}


def test_signatures_within_the_distance_share_a_key():
    rng = np.random.default_rng(3)
    import pyarrow as pa

    a = rng.integers(0, 256, near_duplicates.SIZE, dtype=np.uint8)
    for _ in range(200):
        b = a.copy()
        b[rng.choice(near_duplicates.SIZE, near_duplicates.MAX_ERRORS, replace=False)] ^= 1
        batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array([a.tobytes(), b.tobytes()])], names=["id", "signature"])
        assert any(keys.column("key")[0] == keys.column("key")[1] for keys in near_duplicates._keys([batch]))


def test_repeated_passages(spark, documents):
    seen, want = set(), {}
    for i, text in sorted({i: text for i, text, *_ in odd_documents() if i is not None}.items()):
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        want[i] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    cut = passages.remove_repeated_passages(documents, spark)
    assert cut.count() == documents.count() and cut.columns == ["doc_id", "text", "lang", "kept", "component_id", "n_words", "n_removed"]
    assert {i: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for i, r in result(cut).items()} == want


def test_suffix_automaton_statistics():
    rng = random.Random(1)
    for _ in range(50):
        known = [[rng.randrange(3) for _ in range(rng.randrange(12))] for _ in range(3)]
        text, automaton = [rng.randrange(3) for _ in range(15)], passages.SuffixAutomaton()
        for one in known:
            automaton.add(one)
        runs = {tuple(one[i:j]) for one in known for i in range(len(one)) for j in range(i, len(one) + 1)} | {()}
        assert list(automaton.matching_statistics(text)) == [max(n for n in range(end + 1) if tuple(text[end - n : end]) in runs) for end in range(1, len(text) + 1)]


def test_texts_are_handled_in_small_slices():
    """Several workers share an executor's memory, and each needs many times a slice."""
    batch = pa.record_batch({"text": ["x" * 1000] * 3000 + [None, "y" * 2_000_000]})
    slices = list(text.text_slices(iter([batch])))
    assert pa.Table.from_batches(slices).equals(pa.Table.from_batches([batch]))
    assert all(s.num_rows == 1 or s.nbytes < 1_200_000 for s in slices[:-1])


def test_vector_groups(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((12, 16))
    x = np.concatenate([centres + rng.standard_normal((12, 16)) * s for s in (0, 0, 0.02, 0.05, 0.1, 0.15)])
    rows = [(i, [float(v) for v in x[i]], int(i % 12 % 3), "z") for i in range(len(x))]
    rows += [(100, None, 1, ""), (101, [0.0] * 16, 1, ""), (102, [math.nan] * 16, 1, ""), (103, [None] + [1.0] * 15, 1, ""), (104, rows[0][1], None, ""), (105, [], 1, ""), (106, rows[0][1][:8], 0, ""), (None, rows[0][1], 0, "")]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n_links string").repartition(3), spark)
    assert found.count() == len(rows)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect() if r.vec_id is not None}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(len(x))[:, None] % 12 % 3 == np.arange(len(x)) % 12 % 3)
    group = np.arange(len(x))
    for _ in range(len(x)):
        group = np.array([group[row].min() for row in near])
    assert {i: got[i] for i in range(len(x))} == {i: (near[i].sum() - 1, group[i], group[i] == i) for i in range(len(x))}
    assert all(got[i] == (0, i, True) for i in range(100, 107))


def test_letters_beyond_16_bits_have_a_language(spark):
    rows = [(i, "\U00020000\U00020001\U00020000 " * 20 if i % 2 else "the stone river", "han" if i % 2 else "en") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, "\U00020000"), (2, "\U00020001\U00020000"), (3, "\U0001f600")], "doc_id long, text string")
    found = {i: r.lang_pred for i, r in result(language.identify_languages(asked, language.train(docs))).items()}
    assert found == {1: "han", 2: "han", 3: "und"}


def test_languages(spark, documents):
    rng = random.Random(2)
    vocabulary = {"aa": "kala talo vesi sininen järvi metsä".split(), "bb": "the stone river under bridge light".split()}
    rows = [(i, prose(rng, 30, vocabulary[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    for n in range(language.ORDER):  # what may follow a context adds up to no more than one
        total = np.zeros((len(model.contexts[n]), 2))
        np.add.at(total, np.searchsorted(model.contexts[n], model.keys[n] >> np.uint64(16)), np.exp(model.log_p[n]))
        assert (total < 1.0001).all()
    tests = [(1000 + i, prose(rng, 12, vocabulary[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 20)] + [(1, None, ""), (2, "12 ...", ""), (3, "語語語 " * 50, "")]
    found = result(language.identify_languages(spark.createDataFrame(tests, "doc_id long, text string, score string"), model))
    assert all(found[i].lang_pred == lang and found[i].accepted and 0.5 < found[i].score <= 1 for i, _, lang in tests[:40])
    assert all(found[i].lang_pred == "und" and found[i].score == 0 and not found[i].accepted for i in (1, 2)) and not found[3].accepted
    assert {r.lang_pred for r in language.identify_languages(documents, language.train(documents.limit(0))).collect()} == {"und"}


def test_mislabelled_texts_leave_unknown_languages_rejected(spark):
    """Invented texts: a few of random letters carry the label of a language, and another language has short texts only."""
    rng = random.Random(3)
    known, unknown = "the stone river under bridge light".split(), "kwiat dzisiaj szybko przyszedł wczoraj mgła".split()
    rows = [(i, prose(rng, 40, known), "bb") for i in range(160)] + [(i, "kala vesi", "aa") for i in range(200, 210)]
    rows += [(i, "".join(rng.choice("qwxzjkvpyf ") for _ in range(300)), "bb") for i in range(300, 304)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [(i, prose(rng, 40, known if i < 20 else unknown)) for i in range(40)]
    found = result(language.identify_languages(spark.createDataFrame(texts, "doc_id long, text string"), model))
    assert np.isfinite(model.limits).all() and [found[i].accepted for i in range(40)] == [True] * 20 + [False] * 20


def test_quality_counts_and_rules(spark, documents):
    labels = spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int")
    found = result(quality.judge_quality(documents, labels, spark))
    for i, text, *_ in odd_documents()[:-2]:
        words = WORD.findall(text or "")
        runs = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {j for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
        some = [line for line in (text or "").split("\n") if WORD.search(line)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(some) - len(set(some)), len(repeated))
        assert r.kept == (not r.base_failed) == (len(words) >= 20 and 100 * len(repeated) <= 30 * len(words))

    rng = random.Random(4)
    good, bad = [prose(rng, 60) for _ in range(90)], [prose(rng, 60).replace(" ", " ### ") for _ in range(90)]  # junk made up for the test
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 90)) for i in range(0, 180, 2)] + [(0, None)], "doc_id long, quality int")
    assert all(r.kept == (i < 90) for i, r in result(quality.judge_quality(docs, labels, spark)).items())


def test_licenses(spark):
    notice = licenses.NOTICES["MIT"][1]
    half = notice.split()
    wrapped = " ".join(half[:30]) + "\n" + " ".join(half[30:]).replace("Software", "program", 1)
    rows = [(1, "x\nReleased under the MIT License."), (2, "Some prose.\n" + wrapped + "\n\nmore"), (3, "He had a licence to fish in the river."), (4, None), (5, ""), (6, "word " * 900 + "All rights reserved. " + "word " * 900)]
    found = [tuple(r)[:3] + (r.exact, r.added, r.missing) for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()]
    assert found == [(1, 1, "MIT", True, [], []), (2, 1, "MIT", False, ["program"], ["software"]), (6, 0, "All-rights-reserved", True, [], [])]


def test_every_notice_of_a_line_is_found():
    """Notices planted in invented texts, side by side and far apart, some wrapped or with other words."""
    rng = random.Random(7)
    scanner = licenses.NoticeScanner(licenses.NOTICES)
    known = [(name, text.split()) for name, texts in licenses.NOTICES.items() for text in texts]
    for _ in range(200):
        text, planted = "", []
        for name, words in (rng.choice(known) for _ in range(rng.randint(1, 6))):
            text += " ".join(rng.choice("stone river the of under a in license".split()) for _ in range(rng.choice([0, 1, 5, 150]))) + " "
            planted.append((text.count("\n"), name))
            words = list(words)
            for at in rng.sample(range(5, len(words)), len(words) // 8 if len(words) >= 16 else 0):
                if not any(sign in words[at].lower() for sign in licenses.SIGNS):
                    words[at] = "otherwise"
            text += "".join(word + rng.choice(["  ", " ", " ", "\n"]) for word in words)
        assert [(line, match[0]) for line, match in scanner.scan(text)] == planted


def test_packing_is_optimal_on_small_cases_and_gapless(spark, documents):
    def fewest(items, capacity, bins=()):
        if not items:
            return len(bins)
        fits = {b: i for i, b in enumerate(bins) if b + items[0] <= capacity}
        return min([fewest(items[1:], capacity, bins[:i] + (b + items[0],) + bins[i + 1 :]) for b, i in fits.items()] + [fewest(items[1:], capacity, (*bins, items[0]))])

    rng = random.Random(6)
    for _ in range(150):
        capacity = rng.choice([10, 20, 33])
        items = sorted((rng.randint(1, capacity) for _ in range(rng.randint(1, 7))), reverse=True)
        fixed, left = packing.fix_dominating_sets(dict(Counter(items)), capacity)
        rest = sorted((x for x, n in left.items() for _ in range(n)), reverse=True)
        assert sum(n for n, _ in fixed) + fewest(rest, capacity) == fewest(items, capacity)
        packed = Counter(x for n, lengths in packing.plan_sequences(dict(Counter(items)), capacity) for x in lengths for _ in range(n))
        assert packed == Counter(items)

    placed = packing.pack_documents(documents, spark, tokens.word_vocabulary(), 256).collect()
    assert len({r.doc_id for r in placed}) == documents.select("doc_id").distinct().count()
    by_sequence = {}
    for r in placed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256


def test_token_files(spark, documents, scratch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokens.word_vocabulary())
    token_files.write_token_files(documents, scratch + "/ids", tokens.word_vocabulary())
    rows = sorted(token_files.read_token_files(spark, scratch + "/ids").collect(), key=lambda r: r.start)
    order, start = sorted(odd_documents(), key=lambda r: (r[0] is not None, r[0])), 0
    assert [r.doc_id for r in rows] == [r[0] for r in order]
    for row, (_, text, *_) in zip(rows, order):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [token_files.END], "<u4")
        assert (row.start, row.n_tokens, zlib.crc32(bytes(row.ids))) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_pieces_decode_losslessly_and_vary(spark, documents):
    from sentencepiece import SentencePieceProcessor

    library, plain = SentencePieceProcessor(model_file=pieces.piece_model()), pieces.PieceCoder(pieces.piece_model())
    for _, text, *_ in odd_documents():
        assert plain.encode(text or "").tolist() == library.encode(text or "")
    varied = [pieces.encode_pieces(documents, pieces.piece_model(), 0.3, seed) for seed in (1, 1, 2)]
    assert all(df.where("not restored").count() == 0 for df in varied)
    first, again, other = ({i: r.ids for i, r in result(df).items()} for df in varied)
    assert first == again and first != other
    odd = pieces.PieceCoder(pieces.piece_model(), 0.3)
    assert odd.decode(odd.encode("a ▁ b" + "x" * 500)) == "a ▁ b" + "x" * 500
    signs = "▁ \ue000\ue002 a▁\ue000 "
    assert odd.decode(odd.encode(signs)) == signs


def test_words_merged_together_are_cut_as_one_by_one(monkeypatch):
    coder = pieces.PieceCoder(pieces.piece_model(), 0.3, 7)
    texts = [text for _, text, *_ in odd_documents()] + ["", None, " ", "  two  spaces ", "a" * 200 + " b", "漢字 𝒳 ▁ unbelievable", "unbelievable governments " * 30]
    together = coder.encode_all(texts, list(range(len(texts))))
    monkeypatch.setattr(pieces, "WORD", 0)
    for i, (text, ids) in enumerate(zip(texts, together)):
        assert ids.tolist() == coder.encode(text, i).tolist()
        assert coder.decode(ids) == (text or "")


def test_pieces_of_a_word_vary_within_a_text_and_between_texts(spark):
    rows = [(i, "government " * 200) for i in range(20)]
    found = result(pieces.encode_pieces(spark.createDataFrame(rows, "doc_id long, text string"), pieces.piece_model()))
    coder = pieces.PieceCoder(pieces.piece_model())
    whole = coder.encode("government")[0]
    assert all(0 < r.ids.count(whole) < 200 for r in found.values())
    assert len({tuple(r.ids) for r in found.values()}) == 20
