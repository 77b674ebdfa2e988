"""A small labelled table of page parts, made up to fit the block classifier.

Each page is a list of (markup, label); 1 marks main text, 0 all else.
"""

WORDS = "The harbour was rebuilt after the storm and the first boats came back within a year"
MENU = '<li><a href="/a">Home</a></li><li><a href="/b">News and views</a></li><li><a href="/c">About us</a></li>'

PAGES = [
    [
        (f"<body><nav><ul>{MENU}</ul></nav>", 0),
        ("<article><h1>Harbour reopens</h1>", 1),
        (f"<p>{WORDS}, the council said.</p><p>Yes.</p><p>{WORDS}. {WORDS}.</p>", 1),
        ('<ul><li>Boats</li><li><a href="/x">Fares and times</a></li></ul></article>', 1),
        ("<footer>Copyright 2024 The Daily Harbour. All rights reserved.</footer></body>", 0),
    ],
    [
        ('<body><header><div>The Daily Harbour, a paper for the coast</div></header><div class="ad">Buy two boats and get one free today.</div>', 0),
        (f"<main><h2>Storm</h2><p>{WORDS}.</p><p>No.</p>", 1),
        (f'<div class="comments"><p>{WORDS}, and I was there.</p><p>Me too!</p></div>', 0),
        ("<p>It will rain.</p></main>", 1),
        (f'<aside><h3>More</h3><p>{WORDS}.</p></aside><form>Your name and address</form></body>', 0),
    ],
    [
        (f'<body><div class="menu">{MENU}</div><div id="cookie-notice"><p>{WORDS}. We use cookies to keep this page running for you.</p></div>', 0),
        (f"<div><p>{WORDS}. {WORDS}.</p><p>{WORDS}.</p><p>{WORDS}. {WORDS}.</p></div>", 1),
        (f'<div class="sidebar"><p>{WORDS}.</p></div><div class="footer"><p>Contact</p></div></body>', 0),
    ],
    [
        ('<body><p><a href="/">Home</a> <a href="/n">News</a></p><p><a href="/l">Log in or sign up</a></p>', 0),
        (f'<h1>How the harbour was rebuilt</h1><p>{WORDS}.</p><p>{WORDS} with <a href="/h">help</a> from all. {WORDS}.</p><p>{WORDS}.</p>', 1),
        ('<p><a href="/1">Ten boats you must see</a></p><p><a href="/2">What the mayor said</a></p></body>', 0),
    ],
    [
        (f"<body><nav>{MENU}<p>{WORDS}</p></nav>", 0),
        ('<article><p>Short.</p><p><a href="/s">See the map</a></p><p>One two three.</p>', 1),
        ('<div class="share">Share this</div><div class="ad">Ad</div>', 0),
        (f"<p>{WORDS}</p></article>", 1),
        (f"<footer><p>{WORDS}</p></footer></body>", 0),
    ],
    [
        (f'<body class="single no-sidebar"><div class="site-header"><p>{WORDS}.</p></div><div class="has-sidebar">', 0),
        (f'<article class="post comments-open"><header class="entry-header"><h1>Harbour reopens</h1></header><p>{WORDS}.</p><p>Yes.</p></article>', 1),
        (f'</div><div class="widget-area"><p>{WORDS}.</p></div><div id="site-footer"><p>{WORDS}.</p></div></body>', 0),
    ],
]
