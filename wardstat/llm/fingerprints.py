"""Document fingerprints from the content words that follow very common words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.ordering import with_position

#: Very common words of English, French, German and Spanish: the places where signatures start.
ANCHORS = (
    "the of and to in is that for with on a an by this are was "
    "le la les de des et un une que qui en dans pour sur est "
    "der die das und den dem ein eine ist von mit für auf "
    "el los las y del por con para se su"
).split()
MARK = "~"


def spot_signatures(text: Column, chain: int = 2, anchors: list[str] = ANCHORS) -> Column:
    """The set of a text's signatures, as sorted 32-bit hashes.

    A signature is the chain of the next ``chain`` words that are not anchors,
    taken at each word that directly follows an anchor. Boilerplate such as menus and
    tables, which has few anchors, leaves few signatures. Case, punctuation and
    white space don't matter. A text in which no anchor is followed by a whole
    chain has one signature, of the text itself; a NULL text counts as empty.
    """
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    marked = F.regexp_replace(plain, f" (?:{'|'.join(dict.fromkeys(anchors))})(?= )", MARK)
    words = F.split(marked, " ", -1)  # "the cat of a dog" gives ~, cat~~, dog: a mark means that an anchor comes next

    def spot(words: Column) -> Column:
        def at(word: Column, i: Column) -> Column:
            following = [F.rtrim(F.get(words, i + n), F.lit(MARK)) for n in range(1, chain + 1)]
            return F.when(word.endswith(MARK) & (F.get(words, i + chain) != ""), F.hash(*following))

        return F.array_sort(F.array_distinct(F.array_compact(F.transform(words, at))))

    # The words are bound to a variable, so that they are not split again for each position.
    found = F.transform(F.array(words), spot)[0]
    return F.transform(F.array(found), lambda s: F.when(F.size(s) > 0, s).otherwise(F.array(F.hash(F.trim(plain)))))[0]


def as_text(signatures: Column) -> Column:
    """The signature set as one string of hexadecimal digits, eight for each signature."""
    return F.array_join(F.transform(signatures, lambda s: F.right(F.lpad(F.hex(s.cast("long")), 16, "0"), F.lit(8))), "")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 if their sizes alone keep it from ``at_least``."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return F.when(small / large < at_least, 0.0).otherwise(common / (small + large - common))


def with_next(docs: DataFrame, width: int = 1024) -> DataFrame:
    """Add each document's signatures and the text and signatures of the next one, by descending doc_id.

    ``docs`` has doc_id (unique) and text. The document after the last is the
    first. Ids fall into stretches of ``width``, so that a stretch never has more
    rows than that, whatever the ids are. Texts are shuffled once; only the first
    document of each stretch is fetched again, for the last one of the stretch above.
    """
    stretch = F.floor(F.col("doc_id") / width)
    heads = docs.groupBy((-stretch).alias("_s")).agg(F.max("doc_id").alias("_head"))
    placed = with_position(heads, ["_s"], "_seq")
    ends = placed.agg(F.max("_seq")).first()[0] or 1
    above = placed.select((-F.col("_s")).alias("_stretch"), (F.col("_seq") % ends + 1).alias("_seq"))
    wanted = placed.select("_head", "_seq").join(above, "_seq").drop("_seq")
    fetched = docs.join(wanted, docs["doc_id"] == wanted["_head"]).select(
        F.col("_stretch"), F.struct("text", spot_signatures(F.col("text")).alias("signatures")).alias("_first")
    )
    down = Window.partitionBy("_stretch").orderBy(F.col("doc_id").desc())
    return (
        docs.withColumn("_stretch", stretch)
        .repartition("_stretch")
        .withColumn("signatures", spot_signatures(F.col("text")))
        .withColumn("_next", F.lead(F.struct("text", "signatures")).over(down))
        .join(fetched, "_stretch")
        .withColumn("_next", F.coalesce("_next", "_first"))
        .select("doc_id", "text", "signatures", F.col("_next.text").alias("next_text"), F.col("_next.signatures").alias("next_signatures"))
    )


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs (doc_id, other_id, likeness) that link every document to its near copies.

    Documents with equal signature sets are stood for by the one of the smallest
    doc_id, to which each of the others is linked. Among these, sets are compared only if
    their sizes allow ``threshold``: sizes fall into geometric ranges, and a set
    is looked up in its own range and the next. In it, two sets that are alike
    enough share one of their rarest signatures, as a set of n has no more than
    n - ceil(threshold * n) + 1 to offer before the rest can't make up for it.
    """
    sets = docs.select("doc_id", spot_signatures(F.col("text")).alias("signatures"))
    classes = sets.groupBy("signatures").agg(F.min("doc_id").alias("id"))
    copies = sets.join(classes, "signatures").filter("doc_id <> id").select("doc_id", F.col("id").alias("other_id"), F.lit(1.0).alias("likeness"))
    spots = classes.select("id", F.size("signatures").alias("n"), F.explode("signatures").alias("spot"))
    usual = spots.groupBy("spot").count()
    ranked = spots.join(usual, "spot").groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("count", "spot"))).alias("spots"))
    offered = ranked.select(
        "id",
        F.col("spots.spot").alias("set"),
        F.floor(F.log("n") / -F.log(F.lit(threshold))).alias("range"),
        F.explode(F.slice("spots.spot", F.lit(1), (F.col("n") - F.ceil(F.col("n") * threshold) + 1).cast("int"))).alias("spot"),
    )
    sought = offered.withColumn("range", F.explode(F.array("range", F.col("range") + 1)))
    a, b = offered.alias("a"), sought.alias("b")
    pairs = a.join(b, (F.col("a.spot") == F.col("b.spot")) & (F.col("a.range") == F.col("b.range")) & (F.col("a.id") != F.col("b.id")))
    alike = pairs.select(
        F.greatest("a.id", "b.id").alias("doc_id"), F.least("a.id", "b.id").alias("other_id"), likeness(F.col("a.set"), F.col("b.set"), threshold).alias("likeness")
    )
    return alike.filter(F.col("likeness") >= threshold).distinct().union(copies)
