"""Hand-written synthetic page layouts for the HTML extraction tests."""

# The main content is {title}, {first} and {rest}; {talk} and {note} are long and short boilerplate.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article><h1>{title}</h1>
        {first}{rest}</article><aside><p>{talk}</p></aside></main><footer>{note}</footer>""",
    "classes": """<div id="topbar">{menu}</div><div class="cookie-banner"><p>{note}</p></div>
        <div class="wrap has-sidebar"><div class="post"><h1>{title}</h1>{first}{rest}</div>
        <div class="sidebar"><h3>More</h3>{menu}</div></div><div id="pageFooter">{note}</div>""",
    "interrupted": """<article><h1>{title}</h1>{first}<div class="ad-slot">{note}</div>
        <script>var s = "<p>no</p>";</script><form><p>{note}</p><input><button>Go</button></form>
        {rest}<div class="share">{menu}</div></article>""",
    "comments inside": """<nav>{menu}</nav><article><h1>{title}</h1>{first}{rest}
        <section id="comments"><h2>Replies</h2><div><p>{talk}</p></div><div><p>{talk}</p></div>
        </section></article>""",
    "comments outweigh": """<div id="content"><h1>{title}</h1>{first}{rest}</div>
        <ol class="comment-list"><li><article><div class="comment-content"><p>{talk}<p>{talk}</div>
        </article><li><article><p>{talk}<p>{talk}<p>{talk}</article></ol>""",
    "comments beside": """<main><article><h1>{title}</h1>{first}{rest}</article><section>
        <h3>Readers say</h3><div><p>{talk}</p></div><div><p>{note}</p></div></section></main>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<td>{menu}</table>
        <div class="copyright">{note}</div>""",
    "meaningless names": """<div class="x1">{menu}</div><div class="x2"><div class="x3">
        <h1>{title}</h1>{first}{rest}</div><div class="x4">{menu}</div></div>
        <div class="x5">{note} <a href="/">Imprint</a></div>""",
    "page in a form": """<form><div class="nav">{menu}</div><div class="content"><h1>{title}</h1>
        {first}{rest}</div><div class="footer">{note}</div></form>""",
    "headline in a header": """<nav>{menu}</nav><article><header><h1>{title}</h1></header>
        <div class="entry-content">{first}{rest}</div><footer>{note}</footer></article>""",
    "compound names": """<div id="mainnav">{menu}</div><article class="tag-cookies"><h1>{title}</h1>
        {first}<div class="adbox">{note}</div>{rest}</article><div id="usercomments"><p>{talk}
        <p>{talk}<p>{talk}</div><div class="cookiebar">{note}</div>""",
    "linked headline": """<nav>{menu}</nav><article><h1><a href="/">{title}</a></h1>{first}
        <p class="advert">{note}</p>{rest}<section><h2>Comments</h2><article class="comment">
        <p>{talk}</article></section></article>""",
    "site name as h1": """<div id="header"><h1><a href="/">My blog</a></h1><p>{note}</p></div>
        <div id="content"><h2>{title}</h2>{first}{rest}</div><div id="sidebar"><p>{talk}</div>""",
    "wrapped blocks": """<nav>{menu}</nav><article><div><h1>{title}</h1></div><div><div>{first}
        </div></div><div class="promo">{note}</div><div><div>{rest}</div></div></article>""",
    "bare comments": """<main><article><h1>{title}</h1>{first}{rest}</article><div><h2>Comments</h2>
        <p>{talk}</p><p>{talk}</p><p>{talk}</p></div></main>""",
    "nested tables": """<table><tr><td><img><td><h1>Site</h1><h2>Some motto</h2></table><table><tr>
        <td><table><tr><td>{menu}</table><td><table><tr><td><table><tr><td><p>{title}</p>{first}
        {rest}</table></table></table>""",
    "no container": "<nav>{menu}</nav><h1>{title}</h1>{first}{rest}<footer>{note}</footer>",
    "sections": """<div role="navigation">{menu}</div><div role="main"><h1>{title}</h1>
        <section>{first}</section><aside>{note}</aside><section>{rest}</section></div>""",
    "unnamed div notice after": """<nav>{menu}</nav><div class="k1"><h1>{title}
        </h1>{first}{rest}</div><div class="k2"><p>{note}</p></div><footer>{note}</footer>""",
    "unknown sidebar": """<header>{menu}</header><div class="col-8"><h1>{title}
        </h1>{first}{rest}</div><div class="col-4"><h3>About</h3><p>{talk}</p>{menu}</div>""",
    "feedback": """<div class="masthead">{menu}</div><div class="story"><h1>{title}
        </h1>{first}{rest}</div><div class="reader-feedback"><div class="item"><p>{talk}</p>
        </div><div class="item"><p>{talk}</p></div></div>""",
    "german": """<div id="kopf">{menu}</div><div id="inhalt"><h1>{title}</h1>{first}
        <div class="werbung">{note}</div>{rest}</div><div id="kommentare"><p>{talk}</p><p>{talk}
        </p></div><div id="fusszeile">{note}</div>""",
    "french": """<div id="entete">{menu}</div><div id="contenu"><h1>{title}</h1>{first}
        <div class="publicite">{note}</div>{rest}</div><div id="commentaires"><p>{talk}</p>
        <p>{talk}</p></div>""",
    "aria": """<main><h1>{title}</h1>{first}<div aria-label="Advertisement"><p>{note}</p>
        </div>{rest}<section aria-label="Comments"><p>{talk}</p><p>{talk}</p></section></main>""",
    "testid": """<div class="css-1"><div data-testid="article-body"><h1>{title}</h1>{first}
        <div data-ad-slot="3">{note}</div>{rest}</div><div data-component="comments"><p>{talk}
        </p><p>{talk}</p></div></div>""",
    "heading comments in article": """<nav>{menu}</nav><article><h1>{title}</h1>{first}{rest}
        <section><h2>3 Comments</h2><div><b>Ann</b><p>{talk}</p></div><div><b>Bo</b><p>{talk}
        </p></div></section></article>""",
    "heading comments in div": """<div>{menu}</div><div><div><h1>{title}</h1>{first}{rest}</div>
        <div><h3>Comments</h3><div><p>{talk}</p></div><div><p>{talk}</p></div><div><p>{talk}</p>
        </div></div></div>""",
    "labelled advert": """<article><h1>{title}</h1>{first}<div><div>Advertisement</div><p>{note}
        </p></div>{rest}</article>""",
    "cookie with button": """<div><p>{note}</p><button>Accept</button></div><div>{menu}</div>
        <div><h1>{title}</h1>{first}{rest}</div>""",
    "formless signup": """<article><h1>{title}</h1>{first}<div><p>{note}</p><input type="email">
        <button>Go</button></div>{rest}</article>""",
    "split body": """<nav>{menu}</nav><div class="article-part"><h1>{title}</h1>{first}</div>
        <div class="ad">{note}</div><div class="article-part">{rest}</div><footer>{note}
        </footer>""",
    "title outside": """<nav>{menu}</nav><h1>{title}</h1><div class="meta"><a href="/">Ann</a>
        </div><div class="body">{first}{rest}</div><aside><p>{talk}</p></aside>""",
    "custom elements": """<site-header>{menu}</site-header><main><h1>{title}</h1>{first}{rest}
        <cookie-banner>{note}</cookie-banner><comment-thread><p>{talk}</p></comment-thread>
        </main>""",
    "span notice": """<article><h1>{title}</h1>{first}<span class="cookie-notice">{note}
        </span>{rest}</article>""",
    "related in article": """<article><h1>{title}</h1>{first}{rest}<div><h3>Read more</h3>{menu}
        </div></article>""",
    "comment articles": """<main><article><h1>{title}</h1>{first}{rest}</article><section>
        <article><p>{talk}</p></article><article><p>{talk}</p></article></section></main>""",
    "aside article": """<div id="main"><h1>{title}</h1>{first}{rest}</div><aside><article>
        <h1>Other</h1><p>{talk}</p></article></aside>""",
    "long footer with h1": """<div class="post"><h2>{title}</h2>{first}{rest}</div><footer>
        <h1>Site</h1><p>{talk}</p><p>{talk}</p><p>{talk}</p></footer>""",
    "comments with h1": """<article><h1>{title}</h1>{first}{rest}</article>
        <section class="comments"><h1>Comments</h1><p>{talk}</p><p>{talk}</p><p>{talk}</p>
        </section>""",
    "no headline": """<div class="menu">{menu}</div><div><p>{title}</p>{first}{rest}</div>
        <div class="comments"><p>{talk}</p><p>{talk}</p><p>{talk}</p></div>""",
    "unclosed nav": """<div class="nav"><ul><li><a href="/">Home<li><a href="/">More</ul></div>
        <div class="content"><h1>{title}</h1>{first}{rest}<div class="footer">{note}""",
    "named anchor": """<nav>{menu}</nav><a name="top"><div><h1>{title}</h1>{first}{rest}</div>
        <footer>{note}</footer>""",
    "mismatched heading": """<nav>{menu}</nav><article><h1>{title}</h2>{first}{rest}</article>""",
    "article in banner class": """<nav>{menu}</nav>
        <article class="post category-advertising tag-social"><h2>{title}</h2>{first}{rest}
        </article><footer>{note}</footer>""",
    "roles": """<div role="banner"><p>{note}</p></div><div role="main"><h1>{title}
        </h1>{first}{rest}</div><div role="complementary"><p>{talk}</p></div>
        <div role="alertdialog"><p>{talk}</p></div>""",
    "plurals": """<div class="menus">{menu}</div><article><h1>{title}</h1>{first}
        <div class="adverts">{note}</div><div class="notices"><p>{note}</p></div>{rest}
        <div class="widgets"><p>{talk}</p></div></article>""",
    "sr only": """<a class="skip-link" href="#m">Skip</a><article><h1>{title}</h1>{first}
        <div aria-hidden="true" class="overlay">{note}</div>{rest}</article>""",
    "bootstrap": """<nav class="navbar navbar-expand">{menu}</nav><div class="container">
        <div class="row"><div class="col-md-9"><h1 class="display-4">{title}</h1>{first}
        <div class="alert alert-info" role="alert">{note}</div>{rest}</div>
        <div class="col-md-3"><div class="card"><h5>Recent posts</h5>{menu}</div></div></div>
        </div><footer class="py-4"><p>{note}</p></footer>""",
    "blog engine": """<div id="page" class="site"><header id="masthead"><p class="site-title">
        <a href="/">Site</a></p><p>{note}</p></header><div id="primary"><main id="main">
        <article class="post hentry category-news"><header class="entry-header">
        <h1 class="entry-title">{title}</h1></header><div class="entry-content">{first}{rest}
        </div></article><div id="comments" class="comments-area"><h2>2 thoughts</h2><ol><li>
        <p>{talk}</p></li></ol></div></main></div><aside id="secondary"><p>{talk}</p></aside>
        </div>""",
    "bem": """<div class="l-top">{menu}</div><div class="c-article">
        <h1 class="c-article__title">{title}</h1><div class="c-article__body">{first}
        <div class="c-ad c-ad--inline"><p>{note}</p></div>{rest}</div></div>
        <div class="c-newsletter"><p>{note}</p></div><div class="c-footer">{menu}</div>""",
    "spanish": """<div id="cabecera">{menu}</div><div class="noticia"><h1>{title}</h1>{first}
        <div class="publi"><span>Publicidad</span></div>{rest}</div>
        <div class="lista-comentarios"><p>{talk}</p><p>{talk}</p></div><div id="pie"><p>{note}
        </p></div>""",
    "hashed": """<div class="a9f"><div class="b3c">{menu}</div><div class="q77"><div class="z1">
        <h1>{title}</h1></div><div class="z2">{first}{rest}</div></div><div class="r5">
        <h2>What readers think</h2><div><a href="/u">ann</a><p>{talk}</p></div><div>
        <a href="/u">bo</a><p>{note}</p></div></div></div>""",
    "wiki": """<div id="content"><h1 id="firstHeading">{title}</h1><div id="bodyContent">
        <div id="siteNotice">{note}</div><div>{first}{rest}</div><div id="catlinks">{menu}</div>
        </div></div><div id="panel">{menu}</div><div id="footer"><ul><li>{note}</li></ul></div>""",
    "paywall": """<header>{menu}</header><article><h1>{title}</h1>{first}<div class="paywall">
        <p>{note}</p><a href="/s">Subscribe now</a></div>{rest}</article>""",
    "teaser first": """<nav>{menu}</nav><div class="teasers"><article><h3>
        <a href="/a">Other story</a></h3><p>{note}</p></article></div><article><h1>{title}
        </h1>{first}{rest}</article><footer>{note}</footer>""",
    "old table": """<center><table><tr><td colspan=2><font size=5>Site</font></td></tr><tr>
        <td width=120>{menu}</td><td><h2>{title}</h2>{first}{rest}</td></tr><tr><td colspan=2>
        <small>{note}</small></td></tr></table></center>""",
    "flat comments": """<nav>{menu}</nav><div id="content"><h1>{title}</h1>{first}{rest}
        <h3>Comments</h3><div class="cmt"><p>{talk}</p></div><div class="cmt"><p>{talk}</p>
        </div></div>""",
}
