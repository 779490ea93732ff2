"""Text operators against brute force on small made-up texts."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from larder.llm import decontaminate, html_text, licences, mixture, near_duplicates, quality, quotations, toxicity, urls

DOCS = "doc_id bigint, text string"
BASE = " ".join(f"w{i}" for i in range(60))


def test_near_duplicates_match_all_pairs(spark):
    texts = [BASE, BASE.upper(), BASE.replace("w3 ", "x "), BASE + " end", " ".join(BASE.split()[::-1]), "one", "ONE", "", " ", None, None]
    texts += [BASE.replace(f"w{i} ", f"y{i} ").replace(f"w{i + 20} ", f"z{i} ") for i in range(2, 20)]
    rows = list(enumerate(texts))
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else set(map(tuple, [words])) if words else set()
    lowest = {i: i for i, _ in rows}
    for _ in rows:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS), words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), lowest[i]) for i in sets}


def test_benchmark_windows_and_short_items(spark):
    docs = [(1, BASE), (2, "a b tiny item c"), (3, "nothing here"), (4, None), (5, ""), (None, "say TINY, item!")]
    items = [(7, " ".join(f"W{i}" for i in range(20, 35))), (8, "tiny item"), (9, "..."), (10, None)]
    args = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id bigint, text string")
    got = {r.doc_id: (r.hit_words, r["items"]) for r in decontaminate.benchmark_hits(*args).collect()}
    assert got == {1: (list(range(20, 35)), ["7"]), 2: ([2, 3], ["8"]), None: ([1, 2], ["8"])}
    assert {r.doc_id for r in decontaminate.without_leaks(*args).collect()} == {3, 4, 5}
    assert decontaminate.benchmark_hits(args[0], args[1].limit(0)).count() == 0


def test_classifiers_learn_from_labels_and_take_odd_texts(spark):
    # Made-up insults and filler for the test.
    rows = [(i, f"calm words number {i}. " * 3 + ("you grobnik. " if i % 3 == 0 else "kind day. ") + ("@@ ## " * 5 if i % 2 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows + [(1000, None), (1001, "")], DOCS)
    labels = spark.range(400).selectExpr("id AS doc_id", "int(id % 3 = 0) AS toxic", "int(id % 2 = 0) AS quality")
    toxic = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels), ["doc_id"]).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in toxic if r.doc_id < 400)
    assert all("grobnik" in r.offending[0].text for r in toxic if r.doc_id < 400 and r.offending)
    good = quality.score_quality(docs, quality.fit_quality(docs, labels), ["doc_id"]).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in good if r.doc_id < 400)
    assert len(toxic) == len(good) == 402 and all(0 <= r.score <= 1 for r in toxic + good)
    none = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, none, ["doc_id"]).where("score >= 0.5").count() == 0


def test_licence_notice_is_placed_despite_an_edit(spark):
    text = "Intro é. Permission is hereby granted, free of any charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction. End"
    found = {r.doc_id: r.licences for r in licences.find_licences(spark.createDataFrame([(1, text), (2, None), (3, "mit")], DOCS), ["doc_id"]).collect()}
    assert [n.name for n in found[1]] == ["MIT-permission"] and found[2] == found[3] == []
    assert text[found[1][0].start : found[1][0].end].startswith("Permission") and text[: found[1][0].end].endswith("restriction")


def test_page_text_without_template(spark):
    page = "<body><div><p>Shop hours</p></div><div class='cookie-notice'>Yes</div><p>Story {0} &amp; more<p>Part\n two {0}<aside>Links</aside></body>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)] + [(8, None, None), (9, "x", "<article><h1>T</h1>a<br>b</article><p>c")]
    got = {r.page_id: r.text for r in html_text.extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got[3] == "Story 3 & more\nPart two 3" and got[8] == "" and got[9] == "T\na b"


def test_recurring_blocks_leave_articles_and_text_beside_them_stays(spark):
    page = "<body><article><h1>Title {0}</h1><p>Story {0}</p><div class='kq'>Read <b>our</b> guide</div>Printed here<hr></article><p>Addendum {0}</p></body>"
    same = "<body><div class='ad'>Buy {0}</div><article><p>One story<p>Two parts</article></body>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)] + [(i, f"http://b.example/{i}", same.format(i)) for i in range(10, 18)]
    got = {r.page_id: r.text for r in html_text.extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {i: f"Title {i}\nStory {i}\nAddendum {i}" for i in range(8)} | {i: "One story\nTwo parts" for i in range(10, 18)}


def test_headers_and_named_sections_belong_to_their_article(spark):
    page = (
        "<body><header><h1>Daily {0}</h1></header><div class='related'>More {0}</div><article><header><h1>Title {0}</h1></header>"
        "<p>Story {0}</p><section class='related-work'><p>Others {0}</p></section><div class='share-bar'>Send {0}</div></article></body>"
    )
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)] + [(9, "http://b.example/", page.format(9))]
    got = {r.page_id: r.text for r in html_text.extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {i: f"Title {i}\nStory {i}\nOthers {i}" for i in [*range(8), 9]}


def test_budget_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 1.0, 10.0), ("a", "y", 1.0, 500.0), ("b", "z", 2.0, 500.0)], "d string, s string, weight double, capacity double")
    got = {r.s: r.budget for r in mixture.leaf_budgets(leaves, ["d", "s"], 200.0).collect()}
    assert got == pytest.approx({"x": 10.0, "y": 90.0, "z": 100.0})


def test_mixture_takes_exact_prefixes(spark):
    rows = [(i, "w " * (i % 7), "en" if i % 2 else None, "big" if i % 4 else "small") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    got = mixture.mix_sources(docs).withColumn("n", F.col("doc_id") % 7)
    assert got.where("last_words > n OR n = 0").isEmpty()
    assert abs(got.agg(F.sum(F.expr("epochs * n + last_words"))).head()[0] - sum(i % 7 for i in range(300))) <= 4


def test_mixture_keeps_the_budget_with_repeated_rows_and_follows_target_weights(spark):
    rows = [(i % 40 if i % 3 else None, "w " * (1 + i % 5), "en", "abc"[i % 3]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    total = sum(1 + i % 5 for i in range(600))
    words = F.sum(F.expr("epochs * (length(text) div 2) + last_words"))
    assert abs(mixture.mix_sources(docs).agg(words).head()[0] - total) <= 3
    weights = spark.createDataFrame([("en", "a", 1.0), ("en", "b", 2.0), ("en", "b", 1.0), ("en", "c", 0.0), ("en", "new", 5.0)],
                                    "lang string, source string, weight double")
    got = {r.source: r.n for r in mixture.mix_sources(docs, weights=weights).groupBy("source").agg(words.alias("n")).collect()}
    assert got == pytest.approx({"a": total / 4, "b": total * 3 / 4}, abs=2)


def test_mixture_does_not_shuffle_whole_documents(spark):
    docs = spark.range(30000).selectExpr("id AS doc_id", "repeat('w ', 1 + int(id % 9)) AS text", "'en' AS lang", "string(id % 3) AS source")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "16KB")
    try:
        plan = mixture.mix_sources(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_longest_url_rule_wins(spark):
    made = ["http://M.Example.net/en/1", "http://a.net/x", "http://notnet/", "https://example.com/de/?q", None, "no scheme"]
    rows = spark.createDataFrame([(u,) for u in made], "url string")
    host, path = urls.host_of(F.col("url")), urls.path_of(F.col("url"))
    got = rows.select(urls.matching_rule(host, path, urls.RULES)).collect()
    assert [r[0] for r in got] == ["example.net/en/", "net/", None, "example.com/de/", None, None]


def test_path_rules_do_not_judge_the_rest_of_a_host(spark, scratch):
    made = [f"http://h{i % 7}.example.{end}/{i}" for i in range(60) for end in ("com/de", "org/fr", "net/it", "com/it", "org/it")]
    spark.createDataFrame(list(enumerate(made)), "page_id bigint, url string").write.parquet(f"{scratch}/pages.parquet")
    verdicts = {made[r.page_id]: r.verdict for r in urls.page_url_verdicts(spark, scratch).collect()}
    assert all(verdicts[u] == "block" for u in made if "com/de" in u or "net/it" in u)
    assert all(verdicts[u] == "allow" for u in made if "com/it" in u or "org/it" in u)


def test_addresses_without_a_rule_are_judged_by_what_rules_say_of_their_section(spark, scratch):
    made = [f"http://h{i % 7}.example.{end}/{i}" for i in range(60) for end in ("com/de", "org/fr", "net/it", "org/de", "com/fr")]
    spark.createDataFrame(list(enumerate(made)), "page_id bigint, url string").write.parquet(f"{scratch}/pages.parquet")
    verdicts = {made[r.page_id]: (r.rule, r.verdict) for r in urls.page_url_verdicts(spark, scratch).collect()}
    assert {verdicts[u] for u in made if "org/de" in u} == {(None, "block")}
    assert {verdicts[u] for u in made if "com/fr" in u} == {(None, "allow")}


def test_quotes_order_a_thread(spark):
    # Made-up chat messages.
    rows = [(1, 1, "Hi there"), (1, 2, "> Hi there\nHello!"), (1, 3, "> > Hi there\n> hello\nBye"), (1, 4, None), (2, 1, "> Hi there\nno")]
    got = quotations.thread_messages(spark.createDataFrame(rows, "mailbox bigint, message_id bigint, text string")).collect()
    assert {(r.mailbox, r.message_id): (r.thread_id, r.position, r.text) for r in got} == {
        (1, 1): (1, 0, "Hi there"), (1, 2): (1, 1, "Hello!"), (1, 3): (1, 2, "Bye"), (1, 4): (4, 0, ""), (2, 1): (1, 0, "no"),
    }


def test_partial_interleaved_and_deeper_quotes_find_their_thread(spark):
    # Made-up mails.
    long = "Dear all,\n\nthe oven is broken.\nWho can mend it?\nIt smokes.\n\nAlso, lunch is at noon."
    texts = {
        1: long, 2: "The van is late.", 3: "It smokes.",
        4: "> the oven is broken.\n> Who can mend it?\n> It smokes.\nI can.",
        5: "> the oven is broken. Who can\n> mend it? It smokes.\nNot me.\n> Also, lunch is at noon.\nFine.",
        6: "> The van is late.\nStill?\n\n> Also, lunch is at noon.\nBoth noted.",
        7: "> > I can.\n> A mail that was lost.\nThanks!",
        8: "> Nobody wrote this.\nHm.",
        9: "> the oven is broken.\n> It smokes.\nOpen a window.",
    }
    rows = [(1, i, text) for i, text in texts.items()]
    got = quotations.thread_messages(spark.createDataFrame(rows, "mailbox bigint, message_id bigint, text string")).collect()
    assert {r.message_id: (r.reply_to, r.thread_id) for r in got} == {
        1: (None, 1), 2: (None, 2), 3: (None, 3), 4: (1, 1), 5: (1, 1), 6: (1, 1), 7: (4, 1), 8: (None, 8), 9: (1, 1),
    }
