"""Screening names and free text against a list of people and companies.

Both jobs are equi-joins: what may match shares an exact piece, so no name is
compared with the whole list. The list is one bounded table for all customers.
Its pieces are sent to every executor while there are at most ``MOST_SENT`` of
them; a longer list is sent in parts or joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbeam.functions.names import name_form, words_of
from riskbeam.operators.transactions import dedup
from riskbeam.sources.storage import stored

# Pieces of listed names that are sent to every executor, some 100 bytes each.
MOST_SENT = 1_000_000
# Longest listed name, in characters, whose pieces are looked up at their places.
PLACED = 42


def listed_names(watchlist: DataFrame) -> DataFrame:
    """``ENTRY_ID`` and the ``words`` of each of the entry's names and aliases that has any."""
    every = F.concat(F.array("NAME"), F.coalesce("ALIASES", F.array()))
    names = watchlist.select("ENTRY_ID", F.explode(every).alias("name")).filter(F.col("name").isNotNull())
    return names.select("ENTRY_ID", words_of("name").alias("words")).filter(F.size("words") > 0).distinct()


def _sent(pieces: DataFrame) -> DataFrame:
    pieces = stored(pieces, "listed-pieces")
    return F.broadcast(pieces) if pieces.count() <= MOST_SENT else pieces


def _parts(sizes: dict[int, int]) -> list[list[int]]:
    """Lengths put together while their pieces are at most ``MOST_SENT``; a length with more stays alone."""
    parts, room = [], 0
    for length, n in sorted(sizes.items()):
        if n > room:
            parts.append([])
            room = MOST_SENT
        parts[-1].append(length)
        room -= n
    return parts


def _places(chars_per_edit: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where a name may hold a piece of a listed name: length, listed length, pieces, piece, start from 1, piece length.

    If the piece moved by ``moved`` characters, that took as many edits before
    it, and what remains of the difference in length took edits after it.
    """
    places = []
    for listed in range(1, PLACED + 1):
        for length in range(1, listed * chars_per_edit // (chars_per_edit - 1) + 1):
            edits = max(length, listed) // chars_per_edit
            cuts = edits + 1
            for piece in range(cuts):
                begin, end = piece * listed // cuts, (piece + 1) * listed // cuts
                for moved in range(-edits, edits + 1):
                    fits = 0 <= begin + moved and end + moved <= length
                    if fits and abs(moved) + abs(length - listed - moved) <= edits:
                        places.append((length, listed, cuts, piece, begin + moved + 1, end - begin))
    return places


def similar_names(forms: DataFrame, listed: DataFrame, chars_per_edit: int = 8) -> DataFrame:
    """Pairs of a ``form`` and a ``listed`` form with at most one edit for each ``chars_per_edit`` characters.

    An edit inserts, deletes or replaces one character; the longer form counts.
    A listed form is cut into one piece more than the edits allowed, so one piece
    must be in the partner unchanged. That number depends on the partner's length
    too, and is at most n / (chars_per_edit - 1) for n characters: the form is cut
    in each way there may be, as fewer, longer pieces have fewer chance partners.
    Names look the pieces up at the few places that they can have moved to. Listed names over ``PLACED`` characters are rare:
    their pieces have one length and are looked up at every place. The edits of
    all pairs found are then counted. A pair may come several times.
    """
    if chars_per_edit < 3:
        raise ValueError("chars_per_edit must be 3 or more")
    size, cuts = F.length("listed"), F.col("cuts")
    # The shortest piece of a listed name over PLACED characters.
    part = min(n // (n // (chars_per_edit - 1) + 1) for n in range(PLACED + 1, PLACED + chars_per_edit**2))
    start = F.floor(F.col("piece") * size / cuts)
    end = F.floor((F.col("piece") + 1) * size / cuts)
    placed = size <= PLACED
    most = F.floor(size / (chars_per_edit - 1)) + 1
    least = F.when(placed, F.floor(size / chars_per_edit) + 1).otherwise(most)
    pieces = (
        listed.select("listed", F.explode(F.sequence(least, most)).alias("cuts"))
        .select("listed", "cuts", F.explode(F.sequence(F.lit(0), cuts - 1)).alias("piece"))
        .select(
            "listed",
            F.when(placed, size).otherwise(0).alias("listed_length"),
            F.when(placed, cuts).otherwise(0).cast("int").alias("cuts"),
            F.when(placed, F.col("piece")).otherwise(0).cast("int").alias("piece"),
            F.substring("listed", start + 1, F.when(placed, end - start).otherwise(part)).alias("text"),
            start.cast("int").alias("start"),
        )
    )
    pieces, key = stored(pieces, "listed-pieces"), ["listed_length", "cuts", "piece", "text"]
    longer = forms.filter(F.length("form") > PLACED - PLACED // chars_per_edit)
    parts = F.transform(
        F.sequence(F.lit(0), F.length("form") - part),
        lambda i: F.struct(i.alias("at"), F.substring("form", i + 1, F.lit(part)).alias("text")),
    )
    none = [F.lit(0).alias(c) for c in ("listed_length", "cuts", "piece")]
    anywhere = longer.select("form", *none, F.inline(parts))
    edits = F.floor(F.greatest(F.length("form"), size) / chars_per_edit)
    moved, longer_by = F.col("at") - F.col("start"), F.length("form") - size
    long_pairs = anywhere.join(_sent(pieces.filter("listed_length = 0")), key).filter(F.abs(moved) + F.abs(longer_by - moved) <= edits)
    pairs = long_pairs.select("form", "listed").distinct()
    # A name looks for each listed length apart. So a long list is sent in parts, and no look-up is made twice.
    sizes = {row.listed_length: row["count"] for row in pieces.filter("listed_length > 0").groupBy("listed_length").count().collect()}
    places = _places(chars_per_edit)
    for lengths in _parts(sizes):
        part = pieces.filter(F.col("listed_length").isin(lengths))
        if sum(sizes[n] for n in lengths) <= MOST_SENT:
            part = F.broadcast(part)
        where = forms.sparkSession.createDataFrame(
            [place for place in places if place[1] in lengths],
            "length int, listed_length int, cuts int, piece int, at int, size int",
        )
        at_places = forms.join(F.broadcast(where), F.length("form") == F.col("length")).select(
            "form", "listed_length", "cuts", "piece", F.substring("form", F.col("at"), F.col("size")).alias("text")
        )
        pairs = pairs.unionByName(at_places.join(part, key).select("form", "listed"))
    # Counting stops at the edits allowed, and gives -1 beyond.
    allowed = f"int(floor(greatest(length(form), length(listed)) / {chars_per_edit}))"
    return pairs.select("form", "listed", F.expr(f"levenshtein(form, listed, {allowed})").alias("edits")).filter("edits >= 0")


def screen_counterparties(
    txns: DataFrame, names: DataFrame, watchlist: DataFrame, chars_per_edit: int = 8
) -> DataFrame:
    """Counterparties with a name similar to one on the watchlist, their transactions and customers.

    Names are compared once each, whoever bears them. Only transactions with a
    party that was found are shuffled.
    """
    listed = listed_names(watchlist).select("ENTRY_ID", name_form(F.col("words")).alias("listed")).distinct()
    borne = names.filter(F.col("NAME").isNotNull() & F.col("COUNTERPARTY_ID").isNotNull())
    borne = borne.select("COUNTERPARTY_ID", name_form(words_of("NAME")).alias("form")).filter(F.col("form") != "")
    borne, listed = stored(borne.distinct(), "party-names"), stored(listed, "listed-names")
    similar = similar_names(borne.select("form").distinct(), listed.select("listed").distinct(), chars_per_edit)
    found = borne.join(similar, "form").join(listed, "listed").groupBy("COUNTERPARTY_ID", "ENTRY_ID")
    found = stored(found.agg(F.min("edits").cast("int").alias("edits")), "listed-parties")
    dealings = txns.join(found.select("COUNTERPARTY_ID").distinct(), "COUNTERPARTY_ID", "left_semi")
    dealings = dedup(dealings, "COUNTERPARTY_ID", "ID").groupBy("COUNTERPARTY_ID").agg(
        F.count(F.lit(1)).alias("txns"), F.count_distinct("ID").alias("customers")
    )
    return found.join(dealings, "COUNTERPARTY_ID")


def mentions(texts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Watchlist entries that texts mention: all words of a name, directly one after another.

    ``texts`` has ``source``, ``record_id`` and ``text``; copies count once.
    Every word of a text begins a run of as many words as the longest listed
    name has. The run's first word, or first two, find the names that begin so,
    and a name is mentioned if the run begins with all of its words.
    ``names`` counts an entry's different names in the text.
    """

    def beginning(words: Column, n: int) -> Column:
        return F.array_join(F.slice(words, 1, n), " ")

    listed = listed_names(watchlist).withColumn("head", beginning(F.col("words"), 2))
    listed = _sent(listed)
    longest = listed.agg(F.max(F.size("words"))).first()[0] or 1
    words = texts.filter(F.col("text").isNotNull()).select("source", "record_id", words_of("text").alias("all"))
    starts = F.sequence(F.lit(1), F.size("all"))
    runs = words.filter(F.size("all") > 0).select(
        "source", "record_id", F.explode(F.transform(starts, lambda i: F.slice("all", i, longest))).alias("run")
    )
    heads = F.array_distinct(F.array(beginning(F.col("run"), 1), beginning(F.col("run"), 2)))
    met = runs.select("*", F.explode(heads).alias("head")).join(listed, "head")
    met = met.filter(F.slice("run", F.lit(1), F.size("words")) == F.col("words"))
    return met.groupBy("source", "record_id", "ENTRY_ID").agg(F.count_distinct("words").cast("int").alias("names"))
