"""Labelled web pages that train the extraction of main text.

The pages are made up: each layout below is filled with sentences in several languages.
Elements with the class or id ``labelledmain`` hold the main text, all others the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle

#: The class name that marks main text; the model never sees it.
LABEL = "labelledmain"

_SENTENCES = """\
The river rose again last night and the lower road is closed.|Most of the old mill was rebuilt after the fire, but the wheel is new.
She wrote the first chapter on a train.|In the north the harvest came early, while the south waited for rain.
Der Fluss ist über Nacht gestiegen, und die untere Straße bleibt gesperrt.|Die Ernte kam in diesem Jahr früh.
Am Abend las er den Brief noch einmal und legte ihn dann in die Schublade.|Das Museum zeigt Karten aus drei Jahrhunderten.
La rivière a monté cette nuit et la route du bas est fermée.|Le musée expose des cartes de trois siècles.
Elle a écrit le premier chapitre dans un train, entre deux gares.|La récolte est arrivée tôt cette année.
El río subió anoche y el camino de abajo está cerrado.|La cosecha llegó temprano este año, aunque llovió poco.
Escribió el primer capítulo en un tren.|El museo muestra mapas de tres siglos.
Yes.|Short note.|42 km|Not every paragraph is long, and some have no full stop"""

_M = f'class="{LABEL}"'
#: $ stands for a sentence, % for a few sentences, & for a link of a menu.
_MENU = "<ul><li>&</li><li>&</li><li>&</li><li>&</li></ul>"
_LAYOUTS = (
    f"<head><title>$</title></head><nav>{_MENU}</nav><article {_M}><h1>$</h1><p>%</p><p>%</p><p>$</p></article><footer>© 2020 $</footer>",
    f"<header><h2>$</h2>{_MENU}</header><main><article {_M}><h1>$</h1><p>%</p><h2>$</h2><p>%</p><ul><li>$</li><li>$</li></ul></article></main><footer><p>$</p>{_MENU}</footer>",
    f'<nav>{_MENU}</nav><div class="ad">%</div><article {_M}><h1>$</h1><p>%<p>%<p>$</article><footer>&copy; $ %</footer>',
    f'<div class="ad">$</div><article><div {_M}><h1>$</h1><p>%</p></div><div class="ad">%</div><div {_M}><p>%</p><p>%</p></div></article><aside><h3>$</h3><p>%</p></aside>',
    f'<div id="header">$</div><div class="menu">{_MENU}</div><div class="content"><div {_M}><h1>$</h1><p>%</p><p>%</p></div></div><div class="sidebar"><p>%</p></div><div id="footer">$</div>',
    f'<div class="navbar">{_MENU}</div><div class="post"><div {_M}><h2>$</h2><p>%</p><blockquote>%</blockquote><p>$</p></div></div><div class="comments"><h3>$</h3><p>%</p><p>%</p></div><footer>$</footer>',
    f'<div class="cookie notice"><p>%</p></div><main><div {_M}><h1>$</h1><p>%</p><p>%</p></div><section class="comments"><div class="comment"><p>%</p></div><div class="comment"><p>%</p></div></section></main>',
    f'<article><div {_M}><h1>$</h1><p>%</p><p>%</p></div><section id="comments"><article class="comment"><p>%</p></article><article class="comment"><p>%</p></article></section></article><footer><p>%</p></footer>',
    f'<article><header><p>$</p></header><div {_M}><p>%</p><p>%</p></div><form><p>$</p><label>$</label><button>$</button></form><footer><p>$</p></footer></article>',
    f'<nav>{_MENU}</nav><article><div {_M}><h1>$</h1><p>%</p></div><aside class="related"><p>%</p>{_MENU}</aside><div {_M}><p>%</p></div><div class="share">& & &</div></article><div class="newsletter"><p>%</p></div>',
    f'<div role="banner">$</div><div role="main"><div {_M}><h1>$</h1><p>%</p><table><tr><td>$</td><td>$</td></tr></table><p>%</p></div></div><div role="complementary"><p>%</p></div><div role="contentinfo">$</div>',
    f'<div class="promo banner"><p>%</p></div><div class="entry story"><div {_M}><h1>$</h1><p>%</p><pre>$</pre><p>%</p></div></div><div class="sponsored advert"><p>%</p></div><div class="copyright">© $</div>',
    f'<aside class="notice"><p>%</p></aside><section {_M}><h1>$</h1><p>%</p><p>$</p></section><aside><p>%</p></aside><form class="search"><p>$</p></form><footer><div>$</div></footer>',
    f'<article {_M}><p>$</p></article><footer>$</footer>',
    f'<nav>{_MENU}</nav><div class="advertisement">%</div><article {_M}><h1>$</h1></article><div class="ads">$</div><footer>© %</footer>',
    f'<div class="breadcrumb">& &</div><article class="text body" {_M.replace("class=", "id=")}><h1>$</h1><p>% & %</p><figure><figcaption>$</figcaption></figure><p>%</p></article><div class="reader comments"><p>%</p></div><div class="disclaimer"><p>%</p></div>',
    f'<nav><p>$</p></nav><div class="warning notice">%</div><main><article {_M}><h1>$</h1><p>%</p></article></main><aside class="ad"><p>%</p></aside><footer><p>%</p></footer>',
    f"<nav>{_MENU}</nav><footer>$</footer>",
    f'<article><h1 {_M}>$</h1><p {_M}>%</p><div class="ad">%</div><p {_M}>%</p><section class="comments"><p>%</p><p>%</p></section></article>',
    f'<article><p {_M}>%</p><div class="notice"><p>%</p></div><p {_M}>%</p><aside><p>%</p></aside><p {_M}>%</p><section class="related"><p>%</p></section></article>',
    f'<main><section><h2 {_M}>$</h2><p {_M}>%</p><p class="ad">%</p><p {_M}>$</p></section><section class="comment"><div>%</div></section><section class="sidebar"><p>%</p></section></main>',
    f'<article><p {_M}>%</p><form><p>%</p></form><p {_M}>%</p><nav>& &</nav><p {_M}>$</p><footer><p>%</p></footer></article><section id="comments"><p>%</p></section>',
    f'<div class="content"><p {_M}>%</p><div class="promo">%</div><p {_M}>%</p><div class="advert">$</div><p {_M}>%</p><div class="comments"><p>%</p></div></div>',
)


def labelled_pages(copies: int = 6) -> Iterator[str]:
    """Each layout several times with other sentences."""
    sentences = cycle(_SENTENCES.replace("\n", "|").split("|"))
    for copy in range(copies):
        for number, layout in enumerate(_LAYOUTS):
            page = []
            for char in layout.replace("&copy;", "©"):
                if char == "$":
                    page.append(next(sentences))
                elif char == "%":
                    page += [" ".join(next(sentences) for _ in range(2 + (copy + number) % 4))]
                elif char == "&":
                    page.append(f'<a href="/{copy}">{next(sentences).split()[0]}</a>')
                else:
                    page.append(char)
            next(sentences)
            yield "<html><body>" + "".join(page) + "</body></html>"
