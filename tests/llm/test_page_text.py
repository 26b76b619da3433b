import random
import tracemalloc

from loanlens.llm import page_text
from loanlens.llm.page_blocks import invent_page, leaf_blocks


def pages(spark, texts):
    return spark.createDataFrame([(i, f"http://site.example/{i}", t, "clash") for i, t in enumerate(texts)], "page_id long, url string, html string, text string")


def test_blocks_decode_references_and_survive_broken_markup():
    page = "<body><nav><li><a href='>'>Home</a><li>B</nav><p>a &amp; b&copy;<b>\n bold<br>x<p>c<!-- no --><script>'</p>'</script> d <p hidden>no</p><td>1<td>2 &lt;i&gt; 3 < 4 <p"
    assert [b.text for b in leaf_blocks(page)] == ["Home", "B", "a & b© bold x", "c d", "1", "2 <i> 3 < 4"]
    assert leaf_blocks("") == [] and leaf_blocks("<") == leaf_blocks("<" * 1) and leaf_blocks("<!doctype html>") == []


def test_only_hidden_elements_lose_their_text():
    shown = ['class="wrapper overflow-hidden"', 'aria-hidden="false"', "data-hidden", 'title="display:none"', 'class="hidden"', 'style="color:red"']
    for attributes in shown:
        assert [b.text for b in leaf_blocks(f"<div {attributes}><p>story</p></div>")] == ["story"], attributes
    for attributes in ("hidden", 'id=a HIDDEN=""', 'style="color:red; display : none"', "style=display:none"):
        assert [b.text for b in leaf_blocks(f"<div {attributes}><p>story</p></div><p>end")] == ["end"], attributes


def test_a_self_closed_drawing_ends_at_its_own_tag():
    page = '<p>a<svg viewBox="0 0 1 1"/>b</p><p>c<svg><path d="x"/><text>no</text></svg>d</p><p>e<svg />f'
    assert [b.text for b in leaf_blocks(page)] == ["ab", "cd", "ef"]


def test_labels_held_out_pages(spark):
    rng = random.Random(1234)
    made = [invent_page(rng) for _ in range(300)]
    expected = ["\n\n".join(b.text for b, keep in zip(leaf_blocks(page), labels, strict=True) if keep) for page, labels in made]
    got = {r.page_id: r.text for r in page_text.extract_text(pages(spark, [p for p, _ in made])).collect()}
    assert sum(got[i] == text for i, text in enumerate(expected)) > 0.93 * len(made)


def test_odd_pages(spark):
    long = "<article><h1>Title</h1>" + "<p>some words of the story</p>" * 3000 + "</article>"
    out = page_text.extract_text(pages(spark, [None, "", "<html></html>", long, long]))
    assert out.columns == ["page_id", "url", "html", "text"]
    got = {r.page_id: r.text for r in out.collect()}
    assert [got[i] for i in range(3)] == ["", "", ""]
    assert got[3] == got[4] == "\n\n".join(["Title", *["some words of the story"] * 3000])
    assert page_text.extract_text(pages(spark, ["x"]).limit(0)).count() == 0


def test_a_long_page_takes_little_memory_for_each_block():
    weights, blocks = page_text.train(), leaf_blocks("<p>some words of the story</p>" * 20_000)
    tracemalloc.start()
    labels = page_text.label_pages([blocks], weights)[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(labels) == 20_000 and peak < 3000 * len(blocks)


def test_reads_pages_in_other_styles(spark):
    # Written by hand for this test, unlike the pages that the labeller learns from.
    story = ["The council met on Tuesday to discuss the new bridge, which has been delayed twice.", "Residents said that they had waited long enough, and asked for a firm date.", "A final vote is expected next month, after the budget has been reviewed."]
    table = "<html><body><table><tr><td><a href=/>Start</a> <a href=/n>News</a></td></tr><tr><td>" + "".join(f"<p>{p}</p>" for p in story) + "</td></tr></table></body></html>"
    plain = "<body><ul><li><a href=/>Home</a><li><a href=/a>About</a></ul><main>" + "".join(f"<div>{p}</div>" for p in story) + "</main><footer><a href=/p>Privacy</a></footer>"
    for row in page_text.extract_text(pages(spark, [table, plain])).collect():
        assert all(p in row.text for p in story) and "Privacy" not in row.text and "Home" not in row.text
