"""A small table of labelled page blocks: made-up pages whose main text is marked ``data-main``."""

PAGES = (
    # News page with semantic tags, short and long paragraphs, and reader comments.
    """<html><body><header><a href=/>The Daily Example</a></header><nav><ul><li><a href=/a>Home</a></li><li><a href=/b>World
    news</a></li><li><a href=/c>Sport</a></li></ul></nav><div class="cookie-notice"><p>We use cookies to make this site work and
    to learn how readers use it. You can change your choice at any time in the settings.</p></div><main><article>
    <h1 data-main>River bridge opens to traffic</h1><p data-main>The new bridge opened on Monday morning after two years of work, a
    month later than planned, and the first cars crossed it at nine.</p><p data-main>Nobody was hurt.</p><p data-main>See the <a
    href=/map>map of the route</a> for details.</p><h2 data-main>What comes next</h2><p data-main>The old bridge will be taken down
    in spring, when the water is low enough for the cranes to stand on the bank.</p></article><section class="comments"><h3>Comments
    </h3><div class="comment"><p>I drove over it this morning and it saves me ten minutes every day, well done to everyone.</p></div>
    <div class="comment"><p>Too late and too dear.</p></div></section></main><aside><h3>Most read</h3><ul><li><a href=/1>Town hall
    clock stops again</a></li><li><a href=/2>School wins prize</a></li></ul></aside><footer><p>Copyright The Daily Example. All
    rights reserved. Printing and copying of this page needs our written permission.</p></footer></body></html>""",
    # Blog built of plain divs, told apart by class names only.
    """<html><body><div id="header"><a href=/>My garden</a></div><div class="menu"><a href=/x>Posts</a> <a href=/y>About</a></div>
    <div class="ad"><p>Buy two spades and get a third one free, only this week in all our shops.</p></div><div class="post">
    <h2 data-main>Planting beans</h2><p data-main>Beans like warm soil, so wait until the middle of May before you sow them.</p>
    <ul><li data-main>Soak the seeds</li><li data-main>Dig a shallow row</li></ul><p data-main>Water well.</p></div>
    <div class="sidebar"><p>I have been growing vegetables behind my house for more than twenty years now.</p><p><a href=/t>Tomatoes
    </a></p></div><div class="newsletter"><form><p>Leave your address and get a letter from me every month.</p></form></div>
    <div id="footer">Powered by an example</div></body></html>""",
    # Old page with no names at all: only length and links tell.
    """<html><body><table><tr><td><a href=/1>Index</a></td><td><a href=/2>Next page</a></td></tr></table><div><p data-main>This page
    describes how to bind a book by hand with needle and thread, from folding the sheets to gluing the cover on.</p><p data-main>Fold
    every sheet in the middle and press the fold flat with a bone folder, then put four sheets inside each other to make one
    gathering, and repeat this until the whole book lies before you.</p></div><p><a href=/3>Next</a></p><p><a href=/1>Index</a> <a href=/3>Site map</a></p>
    <p>Last changed in March</p><p><a href=mailto:x>Mail</a></p></body></html>""",
    # The same kind of page with a slogan above and a count of visitors below the text.
    """<html><body><p><a href=/1>Back</a> <a href=/2>Up</a></p><p>All about paper</p><p><a href=/3>Shop</a></p><div><p data-main>Paper
    is made from wood, straw or old rags, which are boiled, beaten to a pulp and spread on a sieve.</p><p data-main>It then dries.</p>
    <p data-main>A good sheet holds its form when wet and does not let the ink run, for which it is dipped in a bath of thin glue after
    the first drying.</p></div><p><a href=/3>Shop</a> <a href=/4>Guest book</a></p><p>You are visitor 4711</p></body></html>""",
    # Article with an advert and a share bar inside it.
    """<html><body><nav><a href=/>Start</a></nav><article><header><h1 data-main>A short walk
    </h1><p data-main>By a walker</p></header><p data-main>We left early.</p><p data-main>Why?</p><p data-main>The sun was up.</p><p data-main>So.</p><div class="advert"><p>Walking boots at half price
    while stocks last, order now and pay later.</p></div><p data-main>The path follows the stream for an hour and then climbs through
    the wood to the ridge, where the wind was strong.</p><p data-main>We turned back.</p><p data-main>Home.</p><div class="share"><a href=/s>Share</a></div></article><footer>Contact and
    imprint</footer></body></html>""",
    # A very short article right between a menu and more links.
    """<html><body><nav><a href=/>Start</a></nav><article><h1 data-main>Closed on Monday</h1><p data-main>Sorry.</p></article><nav>
    <a href=/n>Next</a></nav><article><h1 data-main>Found</h1><p data-main>Keys.</p><p><a href=/m>More</a></p></article></body></html>""",
    # A page that was cut off while loading, and one that is nothing but an article.
    """<html><body><div><a href=/>Start</a></div><article><h1 data-main>Late trains</h1><p data-main>Trains on the coast line run an
    hour late.</p><p data-main>Take the b""",
    """<article><p data-main>Snow.</p></article>""",
    # A page that lies in one form, and a layout whose wrapper is named after its sidebar.
    """<html><body class="has-menu"><form id="aspnetForm"><div class="menu"><a href=/>Start</a></div><div id="content"><h1 data-main>Opening
    hours</h1><p data-main>The office is open from Monday to Friday between nine and four, and closed on public holidays.</p></div>
    <div id="footer">Office of an example town, all rights reserved</div></form></body></html>""",
    """<html><body><div class="with-sidebar"><article><h1 data-main>Ferry timetable</h1><p data-main>From May on the ferry crosses
    the lake every hour, and twice an hour on Sundays.</p></article><div class="sidebar"><p>Subscribe to our weekly letter to read about
    offers on the lake.</p></div></div></body></html>""",
)
