"""Toxicity, main text and personal data on built rows, and the whole pipeline."""

from __future__ import annotations

import re
import random
import time

import corpus_pipeline
import pytest

from eventide.llm import main_text, personal_data, queries, toxicity


# Invented clauses with invented insults ("grubble..."), made up for the test.
@pytest.fixture(scope="module")
def rated(documents, spark):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(900):
        words = [f"w{rng.randrange(400)}" for _ in range(40)]
        toxic = i % 6 == 0
        for at in rng.sample(range(40), 5 * toxic):
            words[at] = f"grubble{rng.choice('abcd')}"
        rows.append((i, " ".join(words) + "."))
        labels.append((i, int(toxic)))
    return documents(rows), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_toxicity_on_held_out_rows(rated):
    docs, labels = rated
    truth = dict(map(tuple, labels.collect()))
    rows = [r for r in toxicity.score_documents(docs, labels).collect() if r.held_out]
    assert len(rows) > 150 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == truth[r.doc_id] for r in rows) >= 0.97 * len(rows)
    kept = toxicity.keep_civil(docs, labels)
    assert kept.columns == docs.columns and 700 < kept.count() < 780


def test_toxicity_of_odd_rows(odd_documents, no_documents, spark):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, toxic int")
    scores = toxicity.score_documents(odd_documents, labels).collect()
    assert len(scores) == odd_documents.count() and all(r.score is not None for r in scores)
    assert toxicity.score_documents(no_documents, labels.limit(0)).count() == 0


def test_grammar_weighs_context():
    lexicon = toxicity.Lexicon({})

    def score(clause: str) -> float:
        return sum(toxicity.clause_scores(clause.split(), lexicon))

    plain = score("what an idiot")
    assert score("you are an idiot") > plain > score("he said idiot was wrong") > 0
    assert plain > score("this is not an idiot") and score("they will kill you") > 3 * score("kill the lights")
    assert score("a quiet day") == 0
    assert score("he said, you are an idiot") == score("he said you are an idiot") < score("he left, you are an idiot")
    assert score("not now, you idiot") == score("you idiot") and score("you kill time") < score("kill you")


# Invented sentences with invented insults and threats, made up for the test.
def test_grammar_decides_where_words_do_not(documents, spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(1200):
        kind = rng.choice(["insult"] * 3 + ["threat", "report", "denial"] + ["none"] * 8)
        said = {"insult": "you are a {}", "threat": "i will vorple you", "report": "he wrote, you are a {}",
                "denial": "this is not a {}", "none": "a w1 day"}[kind]
        filler = [" ".join(f"w{rng.randrange(300)}" for _ in range(8)) for _ in range(4)]
        rows.append((i, ". ".join([*filler, *[said.format("grubble" + rng.choice("abcd"))] * 2]) + "."))
        labels.append((i, int(kind in ("insult", "threat"))))
    truth = dict(labels)
    docs = documents(rows)
    labelled = spark.createDataFrame(labels, "doc_id long, toxic int")
    stems = toxicity.fit_toxicity(docs, labelled).stems
    assert {name for stem, (name, _) in stems.items() if stem.startswith("vorp")} == {"threat"}
    assert {name for stem, (name, _) in stems.items() if stem.startswith("grub")} == {"insult"}
    found = [r for r in toxicity.score_documents(docs, labelled).collect() if r.held_out]
    # Words alone cannot tell an insult from one that is denied or reported.
    assert sum((r.score >= 0.5) == bool(truth[r.doc_id]) for r in found) >= 0.97 * len(found)


def test_conflicting_labels_count_as_toxic(documents, spark):
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 0)], "doc_id long, toxic int")
    rows = toxicity.training_rows(documents([(1, "a"), (2, "b")]), labels).collect()
    assert {(r.text, r.toxic) for r in rows} == {("a", 1), ("b", 0)}


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{a:b}</style></head><body>
<header><a href=/>Home</a> A fine site</header><nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav>
<div class="cookie-notice">We use cookies. Please accept them all before you read on.</div>
<article><header><h1>Head&amp;line</h1></header><p>First <b>bo</b>ld&nbsp;  words.<p>Short.
<div class="ad">Buy this wonderful thing now, it is cheap and good.</div><script>var x = "</p>";</script>
<p>Last one &lt;here&gt;.</p><section class="comments"><p>I liked reading this article very much indeed.</p></section></article>
<aside>Related: another long story about things that nobody needs.</aside>
<form><label>Mail</label><button>Send</button></form><footer>&copy; us, all rights reserved.</footer></body></html>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, None), (3, "u", "", "x"), (4, "u", "<p", "x"),
                                   (5, "u", "Only a plain sentence, nothing else.", "x"), (1, "u", PAGE, "x")],
                                  "page_id long, url string, html string, text string")
    text = "Head&line First bold words. Short. Last one <here>."
    assert sorted((r.page_id, r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect()) == [
        (1, text, len(text)), (1, text, len(text)), (2, "", 0), (3, "", 0), (4, "", 0),
        (5, "Only a plain sentence, nothing else.", 36)]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


STORY = "<p>A long first paragraph of the story, which says what happened and to whom.</p><p>Then it ends.</p>"
TOLD = "A long first paragraph of the story, which says what happened and to whom. Then it ends."


@pytest.mark.parametrize("page", [
    '<body class="has-sidebar"><article>{}</article><aside>More.</aside></body>',
    '<html class="no-banner"><body><div class="site no-comments"><nav>All</nav><article>{}</article></div></body></html>',
    '<body><form action="/"><div class="menu">One two</div><div>{}</div></form></body>',
    '<body><div class="with-sidebar"><div id="text">{}</div><div class="sidebar">More.</div></div><footer>Us.</footer></body>',
    '<div class="no-sidebar"><article>{}</article></div><div class="comments">' + "<p>I liked this very much.</p>" * 20 + "</div>",
    '<div>{}</div><div class="related"><article>Another story.</article></div>',
    '<article><div class="share-text">{}</div></article>',
])
def test_wrappers_do_not_hide_the_main_text(page):
    assert main_text.main_text(page.format(STORY)) == TOLD


LONG = "<p>Somebody else wrote many more words than the story has, and then went on and on.</p>" * 9


@pytest.mark.parametrize("page", [
    '<body><article>{}<section class="comments">' + LONG + '</section></article></body>',
    '<body><main>{}<div class="related">' + LONG + '</div><div class="sidebar">' + LONG + '</div></main></body>',
    '<body><div>{}</div><div class="comments">' + LONG + '</div><div id="sidebar">' + LONG + '</div></body>',
    '<body><div>{}</div><div class="comments"><article>' + LONG + '</article></div></body>',
    '<body><div class="content-sidebar-wrap"><article><h1></h1>{}</article><ul class="replies">' + LONG + '</ul></div><div></div></body>',
    '<body><form><div><h1></h1>{}</div><div class="comment-text">' + LONG + '</div></form><div class="footer">Us.</div></body>',
])
def test_boilerplate_longer_than_the_story_goes(page):
    assert main_text.main_text(page.format(STORY)) == TOLD


def test_a_page_without_a_story_has_no_text():
    assert main_text.main_text(f'<nav>All</nav><div class="comments">{LONG}</div>') == ""


@pytest.mark.parametrize("part", [
    "<b>", "<div>", "<x></y>", "<li><a href=/a>One</a> and two", "<div><a href=/a>A link</a> text</div>", "<p>A few words.<div class=ad>",
    "<ul><li>Some words<li><a href=/a>more</a></ul><p>And so on"])
def test_long_odd_pages_take_seconds(part):
    begun = time.process_time()
    main_text.main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - begun < 60


@pytest.mark.parametrize("tag", [
    '<svg class="icon" viewBox="0 0 1 1"/>', "<svg/>", '<math alt="a > b" />', "<video-player src=a></video-player>",
    "<button-group><button>Send</button></button-group>", "<svg><path d=a /></svg>", "<SVG><title>Icon</title></SVG>"])
def test_text_after_hidden_and_custom_elements_stays(tag):
    assert main_text.main_text(f"<article>{tag}{STORY}{tag}<p>The end.</p></article>") == f"{TOLD} The end."


def test_minimum_cut_equals_trying_everything():
    rng = random.Random(6)
    for _ in range(300):
        n = rng.randrange(1, 9)
        costs = [rng.randint(-6, 6) for _ in range(n)]
        edges = {(a, b): rng.randint(1, 5) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5}

        def price(labels) -> int:
            return sum(c if c > 0 and not x else -c if c < 0 and x else 0 for c, x in zip(costs, labels)) + sum(
                w for (a, b), w in edges.items() if labels[a] != labels[b])

        best = min(price([i >> k & 1 for k in range(n)]) for i in range(1 << n))
        assert price(main_text.minimum_cut(costs, edges)) == best


# The forms as they are stated, without the measures that make them fast.
FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    return sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> str:
    found = []
    for kind, form in enumerate(FORMS.values()):
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 10 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return ",".join(f"{list(FORMS)[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_identifiers_by_form(documents, odd_documents, no_documents):
    # Made-up identifiers, glued together at random.
    parts = ["a@b.c", "x.y@", "@", "d-e.f", "1.2.3.4", "256.1.1.1", ".", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (555) 010-9999", "+", "12", " ", " ", "é", "🙂", "_", "-", "n@m.o_p@q.r", "\n"]
    rng = random.Random(9)
    docs = odd_documents.unionByName(documents([(100 + i, "".join(rng.choices(parts, k=rng.randrange(14)))) for i in range(1500)] +
                                               [(5000, "".join(rng.choices(parts, k=60_000)))]))
    found = personal_data.find_personal_data(docs)
    got = sorted((r.doc_id, r.s) for r in found.select("doc_id", personal_data.span_text(found.base).alias("s")).collect())
    assert got == sorted((r.doc_id, plain_spans(r.text or "")) for r in docs.collect())
    assert personal_data.find_personal_data(no_documents).count() == 0


def test_personal_data_is_counted_by_kind(spark, documents, tmp_path):
    # Made-up identifiers: one kind alone, kinds in another order than they are listed in, and several of one kind.
    texts = ["4111 1111 1111 1111", "+1 (555) 010-9999 or 1.2.3.4 or a@b.example", "a@b.example c@d.example 1.2.3.4 5.6.7.8", None]
    documents(list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in queries.run_personal_data(spark, str(tmp_path)).collect()}
    assert got == {0: (0, 0, 1, 0), 1: (1, 1, 0, 1), 2: (2, 2, 0, 0), 3: (0, 0, 0, 0)}


def test_contexts_discover_unseen_identifiers(documents):
    # Made-up phone numbers; the last one has no country code, so only the words before it tell.
    rows = [(i, f"Please call me on {'+'}1555010{i:04d} soon.") for i in range(8)]
    docs = documents(rows + [(50, "Please call me on 5550177 soon."), (51, "The lot has 5550199 parts.")])
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[3] == "Please call me on <PHONE> soon." and masked[50] == "Please call me on <PHONE> soon."
    assert masked[51] == "The lot has 5550199 parts."


def test_contexts_discover_identifiers_in_groups_and_without_digits(documents):
    # Made-up numbers and addresses; the ones from 50 on have a form that says nothing by itself.
    rows = [(i, f"You can call me on +1 (017) 555-77{i:02d} today.") for i in range(6)]
    rows += [(10 + i, f"Please write mail to {name}.doe@example.com today.") for i, name in enumerate(("jane", "john", "jim"))]
    rows += [(20 + i, f"It was paid with card 4111 1111 1111 {last} today.") for i, last in enumerate((1111, 1129, 1137))]
    docs = documents(rows + [(50, "You can call me on (017) 555-7799 today."), (51, "Please write mail to jane.doe@intranet today."),
                             (52, "It was paid with card 4111 1111 1111 today."), (53, "You can call me on 017 5557 today.")])
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert [masked[i] for i in range(50, 54)] == [
        "You can call me on <PHONE> today.", "Please write mail to <EMAIL> today.", "It was paid with card <CARD> today.",
        "You can call me on <PHONE> today."]


def test_contexts_take_neither_full_stops_nor_dates(documents):
    # Made-up phone numbers and sentences.
    rows = [(i, f"Please call me on {'+'}1555010{i:04d} soon.") for i in range(8)]
    cases = [("Please call me on 5550177 soon.", "Please call me on <PHONE> soon."), ("My number is 5550177.", "My number is <PHONE>."),
             ("Now call me on 5550188.", "Now call me on <PHONE>."), ("Is it 5550188?", "Is it <PHONE>?"),
             ("Then call me on 2024-05-01.", "Then call me on 2024-05-01."), ("Or call me on 01.05.2024 then.", "Or call me on 01.05.2024 then."),
             ("The law of 2024-05-01 was changed.", "The law of 2024-05-01 was changed."),
             ("Do call me on part-7b-x9 then.", "Do call me on part-7b-x9 then.")]
    docs = documents(rows + [(50 + i, text) for i, (text, _) in enumerate(cases)])
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert [masked[50 + i] for i in range(len(cases))] == [text for _, text in cases]


def test_learned_identifiers_are_masked_wherever_they_occur(documents):
    # Made-up phone numbers; 5550177 is learned from row 50 alone.
    rows = [(i, f"Please call me on {'+'}1555010{i:04d} soon.") for i in range(8)]
    docs = documents(rows + [(50, "Please call me on 5550177 soon."), (51, "5550177 is mine."), (52, "Phone: 5550177"),
                             (53, "AB-123456 5550177"), (54, "5550199 is not.")])
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert [masked[i] for i in range(51, 55)] == ["<PHONE> is mine.", "Phone: <PHONE>", "AB-123456 <PHONE>", "5550199 is not."]


def test_contexts_are_learned_until_nothing_is_added(documents):
    # Made-up numbers in layers of three: each layer is found only by patterns that the layer before vouches for.
    layers = [[f"+1555010{i:04d}" for i in range(3)]] + [[f"{layer}55017{i}" for i in range(3)] for layer in range(1, 7)]
    texts = []
    for name, known, further in zip("abcdef", layers, layers[1:]):
        texts += [f"{name}x number {n} ends." for n in known + further[:2]] + [f"{name}y number {n} ends." for n in known + further[2:]]
    masked = personal_data.mask_personal_data(documents(list(enumerate(texts)))).collect()
    assert {r.text[3:] for r in masked} == {"number <PHONE> ends."}


def test_masking_of_a_long_text(documents):
    # Made-up addresses, many more than are located in one go.
    docs = documents([(1, "é ".join(f"write to a{i}@b.example or" for i in range(5000)))])
    assert personal_data.mask_personal_data(docs).first().text == "é ".join(["write to <EMAIL> or"] * 5000)


def test_masking_keeps_rows_and_columns(odd_documents):
    masked = personal_data.mask_personal_data(odd_documents)
    assert masked.columns == odd_documents.columns
    assert sorted(map(str, masked.collect())) == sorted(map(str, odd_documents.collect()))


def test_pipeline(spark, odd):
    pieces = corpus_pipeline.run(spark, odd)
    assert pieces.count() > 0 and pieces.filter("offset + length > 1024").count() == 0
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), odd).columns == docs.columns
