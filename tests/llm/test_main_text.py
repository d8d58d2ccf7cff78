import pytest

from postlens.llm import main_text

ARTICLE = "<h1>A title</h1><p>First &amp; <b>bold</b>\n\n text.</p><p>Second <a href='x>y'>linked</a> one<br>goes on.<p>End."
TEXT = "A title\nFirst & bold text.\nSecond linked one goes on.\nEnd."
MENU = "<nav><ul>" + "<li><a href='/'>Menu entry</a></li>" * 8 + "</ul></nav>"


@pytest.mark.parametrize("page", [
    f"<html><head><title>T</title><style>p {{}}</style></head><body>{MENU}<article>{ARTICLE}</article><footer>By us</footer></body>",
    f"<body>{MENU}<div class='top-banner'>Buy many more things now</div><div id=content>{ARTICLE}</div><aside>More</aside>",
    f"<body><header>The site</header><main>{ARTICLE}<section class='comments'><p>I am a reader with a long opinion</p></section></main>",
    f"<body><article>{ARTICLE}<script>var a = '<p>no</p>' < 3;</script><form>Your name <input></form></article>",
    f"<BODY><ARTICLE>{ARTICLE}</ARTICLE><!-- <p>hidden</p> --><footer>cut off &am",
])
def test_only_the_article_remains(page):
    assert main_text.extract(page) == TEXT


@pytest.mark.parametrize("page", [
    f"<html class='js no-search'><body class='has-sidebar login'>{MENU}<article>{ARTICLE}</article>",
    f"<body>{MENU}<div class='with-sidebar'><article class='comments-open'>{ARTICLE}</article><div class=sidebar>More</div></div>",
    f"<body><main id=search>{ARTICLE}<article class=comment><p>I am a reader with a long opinion</p></article></main>",
    f"<body>{MENU}<div class='with-sidebar'>{ARTICLE}</div>",
    f"<body><form id=page><div class='widget'><article>{ARTICLE}</article></div><p>By us</p></form>",
])
def test_names_around_the_article_do_not_remove_it(page):
    assert main_text.extract(page) == TEXT


def test_a_part_that_holds_far_more_text_than_the_rest_is_the_article():
    prose, opinion = "word " * 300, "opinion " * 300
    assert main_text.extract(f"<div class='sidebar-layout'><div>{prose}</div></div><p>By us</p>") == prose.strip()
    assert main_text.extract(f"<div id=content>{ARTICLE}</div><div class=comments><p>{opinion}</p></div>") == TEXT


def test_learnt_names_do_not_delete_text():
    weights = main_text.PageWeights(other_parts=main_text.OTHER_PARTS | {"content", "h1", "teaser"})
    prose = ("word " * 60).strip()
    article, text = f"{ARTICLE}<p>{prose}</p>", f"{TEXT}\n{prose}"
    assert main_text.extract(f"<body>{MENU}<div class=content>{article}</div><p>By us</p>", weights) == text
    assert main_text.extract(f"<body>{MENU}<article>{article}</article>", weights) == text
    teaser = "<div class=teaser><p>" + "Read this other story. " * 20 + "</p></div>"
    assert main_text.extract(f"<body>{teaser}<div id=text>{article}</div>", weights) == text


@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_short_parts_beside_the_main_container_stay(around):
    prose, last = ("word " * 300).strip(), ("last " * 100).strip()
    aside = "<aside><ul>" + "<li><a href='/'>Menu entry</a></li>" * 60 + "</ul></aside>"
    page = f"<body>{MENU}<{around}><h1>Short title</h1><div><p>{prose}</p></div>{aside}<div><p>{last}</p></div></{around}><div>By us</div>"
    assert main_text.extract(page) == f"Short title\n{prose}\n{last}"
    assert main_text.extract(f"<body><{around}><h1>Title</h1><div><p>{prose}</p></div></{around}>") == f"Title\n{prose}"


def test_text_after_a_very_deep_thread_stays():
    prose = ("word " * 100).strip()
    thread = "<div>" * 300 + "deep" + "</div>" * 300
    page = f"<body><div><article><div><p>{prose}</p>{thread}<p>{prose}</p></div></article></div><p>By us</p>"
    assert main_text.extract(page) == f"{prose}\ndeep\n{prose}"
    assert [b.in_article for b in main_text.page_blocks(page)] == [True, True, True, False]


def test_odd_pages():
    assert main_text.extract(None) == main_text.extract("") == main_text.extract("<p> </p>") == main_text.extract("<nav>a</nav>") == ""
    assert main_text.extract("plain  text, 1 < 2 &lt; 3") == "plain text, 1 < 2 < 3"
    assert main_text.extract("<p>cut in a tag<a hre") == "cut in a tag"
    assert main_text.extract("<p>" + "word " * 50_000) == " ".join(["word"] * 50_000)
    assert main_text.extract("<div><p>a b c</p></div>" * 3_000).count("\n") == 2_999


def test_weights_are_learnt_from_marked_pages(spark):
    page = f"<body>{MENU}<div class='zzteaser'>{'Read this other story. ' * 5}</div><article>{ARTICLE * 3}</article></body>"
    pages = spark.createDataFrame([(i, page, 1) for i in range(30)] + [(31, None, 1), (32, "", 1)], "page_id long, html string, Text int")
    weights = main_text.learn_weights(pages)
    assert weights.word > 0 > weights.tag and "zzteaser" in weights.other_parts and "p" not in weights.other_parts
    found = main_text.add_main_text(pages, weights)
    assert found.columns == ["page_id", "html", "text"]
    texts = {r["page_id"]: r["text"] for r in found.collect()}
    assert texts[0].startswith("A title\nFirst") and "story" not in texts[0] and texts[31] == texts[32] == ""
    assert main_text.learn_weights(pages.where("page_id > 30")) == main_text.PageWeights()
    assert main_text.add_main_text(pages.limit(0), weights).collect() == []


@pytest.mark.parametrize("part", ['<svg class="i"/>{}', '<div class="social-science">{}</div>', '<div class="share-price">{}</div>',
                                  '<section id="search-results">{}</section>'])
def test_article_sections_stay(part):
    words = " ".join(["word"] * 50)
    page = f"<body><article><h1>A title</h1>{part.format(f'<p>{words}</p>')}</article></body>"
    assert main_text.extract(page) == f"A title\n{words}"


@pytest.mark.parametrize("name", ["ad-box", "comments", "share_buttons", "newsletter signup"])
def test_other_parts_of_an_article_go(name):
    page = f"<body><article><h1>A title</h1><p>{'word ' * 50}</p><div class='{name}'>{'other ' * 50}</div></article></body>"
    assert "other" not in main_text.extract(page)


def test_menu_in_a_very_deep_article():
    words = " ".join(["word"] * 50)
    deep = "<div>" * 300 + f"<p>{words}</p><nav>{'menu ' * 50}</nav><p>the end</p>" + "</div>" * 300
    assert main_text.extract(f"<body><article>{deep}<p>a tail</p></article></body>") == f"{words}\nthe end\na tail"
