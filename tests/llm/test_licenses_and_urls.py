import re
import textwrap

from tables import bag, save, save_texts

from shelfwise.llm import licenses, url_filters

MIT = (
    'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to '
    'deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or '
    'sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above '
    'copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", '
    'WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND '
    'NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF '
    'CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.'
)


def test_licences_are_found_in_other_spellings(spark, tmp_path):
    texts = ["Text before.\nReleased under the MIT Licence\nmore", "RELEASED UNDER THE MIT LICENSE!", "Copyright 2020 Someone\nLicensed under the Apache License, Version 2.0.", "the MIT License is released", "", None, "licensed under the apache license  v. 2.0\nlicensed under the apache license  v. 2.0"]
    found = bag(licenses.document_licenses(spark, save_texts(spark, tmp_path, texts)), "doc_id", "license", "n_lines", "whole_text")
    assert set(found) == {(0, "MIT", 1, False), (1, "MIT", 1, True), (2, "Apache-2.0", 1, True), (6, "Apache-2.0", 2, False)}


def test_full_texts_and_notices_within_sentences_are_found(spark, tmp_path):
    wrapped = ["\n".join(textwrap.wrap(MIT, width, initial_indent=sign, subsequent_indent=sign)) for width, sign in ((40, "# "), (78, " * "), (2000, ""))]
    texts = [f"MIT License\n\nCopyright (c) 2020 Someone\n\n{text}\n\nmore text" for text in wrapped] + [MIT, MIT[:500], "All code here is released under the MIT License, as is the rest.", "released under the MIT licenses"]
    found = bag(licenses.document_licenses(spark, save_texts(spark, tmp_path, texts)), "doc_id", "license", "n_lines", "whole_text")
    assert set(found) == {(0, "MIT", 1, False), (1, "MIT", 1, False), (2, "MIT", 1, False), (3, "MIT", 1, True), (5, "MIT", 1, False)}


def test_digests_are_looked_up_in_a_hash_table(spark, tmp_path):
    long = "word " * 30_000
    found = licenses.document_licenses(spark, save_texts(spark, tmp_path, [long + MIT + "\n" + long, long, "Released under the MIT License. " * 5000]))
    assert set(bag(found, "doc_id", "license", "n_lines", "whole_text")) == {(0, "MIT", 1, False), (2, "MIT", 5000, False)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def parts_of(url):
    """Host and path, by string methods."""
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.split("[?#]", rest[len(host):], maxsplit=1)[0]


def test_longest_rule_wins_and_links_decide_the_rest(spark, tmp_path):
    link = '<a href="http://{}/">x</a>'
    pages = [
        (1, "http://WWW.Example.net/en/1", link.format("good.info")), (2, "http://example.net/de/", None), (3, "http://example.com/de/x?q", ""), (4, "http://a.example.com/de", ""),
        (5, "ftp://x.org/fr/#a", ""), (6, None, ""), (7, "no scheme", ""), (8, "http://notnet/", ""), (9, "http://net/", ""), (10, "http://good.info/", ""),
        (11, "http://bad.info?x://y/", link.format("net")), (12, "a://É.info\n/b", ""), (13, "http://example.net", ""), (13, "http://example.net", ""),
    ]
    folder = save(spark, tmp_path, "pages", pages, "page_id long, url string, html string")
    got = {r.page_id: r for r in url_filters.page_verdicts(spark, folder).collect()}
    assert all((got[p].host, got[p].path) == parts_of(url) for p, url, _ in pages)
    rules = {p: r.rule for p, r in got.items() if r.rule}
    assert rules == {1: "example.net/en/", 2: "net/", 3: "example.com/de/", 5: "org/fr/", 9: "net/"}
    assert {p for p, r in got.items() if r.verdict == "block"} == {2, 3, 4, 9, 11, 13}


def test_a_blocked_page_does_not_condemn_its_host(spark, tmp_path):
    pages = [(10 * h + i, f"http://h{h}.example.com/{'de' if i == 0 else 'en'}/{i}", "") for h in range(4) for i in range(6)]
    folder = save(spark, tmp_path, "pages", pages, "page_id long, url string, html string")
    assert {r.page_id for r in url_filters.page_verdicts(spark, folder).collect() if r.verdict == "block"} == {0, 10, 20, 30}


def test_many_hosts_that_link_to_a_blocked_one_are_blocked(spark, tmp_path):
    pages = [(0, "http://net/", "")] + [(i, f"http://h{i}.info/", '<a href="http://net/">x</a>') for i in range(1, 30)]
    folder = save(spark, tmp_path, "pages", pages, "page_id long, url string, html string")
    assert all(r.verdict == "block" for r in url_filters.page_verdicts(spark, folder).collect())


def test_distrust_reaches_hosts_many_links_away(spark, tmp_path):
    hosts = ["net"] + [f"h{i}.info" for i in range(12)]
    pages = [(i, f"http://{host}/", f'<a href="http://{hosts[i - 1]}/">x</a>' if i else "") for i, host in enumerate(hosts)]
    folder = save(spark, tmp_path, "pages", pages, "page_id long, url string, html string")
    assert all(r.distrust > 0 for r in url_filters.page_verdicts(spark, folder).collect())


def test_empty_tables(spark, tmp_path):
    folder = save_texts(spark, tmp_path, [])
    save(spark, tmp_path, "pages", [], "page_id long, url string, html string")
    assert licenses.document_licenses(spark, folder).count() == 0
    assert url_filters.page_verdicts(spark, folder).count() == 0
