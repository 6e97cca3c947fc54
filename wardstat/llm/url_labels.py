"""Labelled URLs that train the URL filter, put together from words that such sites carry in their addresses.

All addresses are made up and use reserved example domains. Both kinds are built by the same rule, so that
only the words tell them apart and not a prefix, an ending or a language folder.
"""

from __future__ import annotations

#: Words of gambling, pill, adult, malware, advertising, link-farm and scam sites.
BLOCKED_WORDS = """
    casino poker roulette blackjack baccarat betting bets sportsbet wager gambling jackpot slots bingo lottery lotto odds freespins
    viagra cialis pills pill meds steroids tramadol xanax weightloss dietpills noprescription enlargement cheap cheapest discountmeds
    porn porno xxx sex sexy nude nudes naked adult erotic escort escorts camgirls livecams webcams hookup milf fetish hentai swingers
    crack cracked keygen warez serials malware trojan phishing nulled torrents freedownload hacktool
    adserver adclick adtrack adnetwork ads banners popunder popup clicktrack clickbait tracker pixel redirect doubleclick
    spam spammer linkfarm backlinks contentfarm seorank buylinks traffic bulkmail followers
    payday quickloans fastcash easymoney getrich doubler airdrop giveaway freegift winprize winner prize claim replica fakewatches millionaire bonus
""".split()

#: Words of ordinary sites, some of which look like the ones above.
ORDINARY_WORDS = """
    weather climate forecast news gazette herald times tribune journal magazine radio television cinema theatre opera orchestra concert
    museum gallery library archive books ebooks novel poetry literature dictionary encyclopedia history heritage archaeology castle cathedral
    university college school campus faculty institute academy lecture thesis research science physics chemistry biology astronomy geology
    mathematics algebra geometry statistics engineering robotics electronics computer software opensource kernel compiler database developer
    docs manual reference tutorial wiki forum community standards protocol network hosting support
    hospital clinic doctor nursing medicine pharmacy surgery dental diabetes cancer vaccine nutrition fitness yoga wellness
    government parliament council ministry embassy police court justice election mayor citizen passport taxes pension customs
    london paris berlin madrid toronto chicago boston sydney mumbai nairobi lisbon oslo vienna geneva seattle sussex essex middlesex
    travel hotel railway airport airline ferry cycling hiking tracking camping mountain valley river island beach harbour garden parks forest
    football cricket tennis rugby hockey swimming athletics marathon olympics chess sailing skiing
    recipes kitchen bakery crackers restaurant coffee vineyard brewery cheese spinach orchard farm farmers market grocery
    furniture carpentry plumbing architecture building housing estate insurance bank savings accounting business factory steel textile
    family children parents kindergarten toys puzzles alphabet language grammar translation english deutsch francais espanol
    music guitar piano jazz festival painting photography design fashion knitting pottery crafts animals birds horses veterinary
    church mosque temple charity volunteers foundation society museumshop letters address adapter advice adventure better winter summer
""".split()

#: How hosts and paths are built from a word, another one of its kind, and a number.
PATTERNS = (
    "https://www.{word}.example.com/en/{number}", "http://{word}-{other}.example.org/{other}", "https://{other}{word}.example.net/de/{number}.html",
    "http://blog.{word}{other}.example.com/", "https://m.{word}.example.org/{number}?page=2", "https://{word}.example.net/{other}/{word}-{number}",
)


def labelled_urls() -> list[tuple[str, int]]:
    """Every word in every pattern, each time beside another word: (url, 1 if blocked else 0)."""
    rows = []
    for blocked, words in enumerate((ORDINARY_WORDS, BLOCKED_WORDS)):
        for at, word in enumerate(words):
            for turn, pattern in enumerate(PATTERNS):
                other = words[(at + 17 * (turn + 1)) % len(words)]
                number = (at * 7919 + turn * 104729) % 100_000  # as large for one kind as for the other
                rows.append((pattern.format(word=word, other=other, number=number), blocked))
    return rows
