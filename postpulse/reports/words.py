"""Word-level reports: score contributions, lexicon coverage and suggested polarities."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import aggregates as agg
from postpulse.functions.expressions import null_to_zero
from postpulse.functions.labels import unpivot_label_counts
from postpulse.functions.text import distinct_words, normalize_language_code
from postpulse.operators.frames import compute_once
from postpulse.operators.joins import fits_broadcast, repeated_lookup
from postpulse.operators.ordering import top_n_per_group
from postpulse.operators.scoring import Lexicon, with_tokens
from postpulse.sources.workspace import cached, checkpoint


def compute_word_contributions(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute phrase counts and positive and negative polarity contributions per head word.

    Flagging a word's first phrase in each post counts distinct posts without shuffling post IDs.
    """

    def flag_first_occurrence(phrase: Column, index: Column) -> Column:
        previous = F.get("phrases", index - 1)
        return phrase.withField("is_first", ~F.equal_null(previous.word, phrase.word))

    contribution = F.col("polarity") / F.col("siblings")
    return (
        compute_once(lexicon.with_phrases(posts), "phrases", F.sort_array("phrases"))
        .select(
            F.size("phrases").alias("siblings"),
            F.inline(F.transform("phrases", flag_first_occurrence)),
        )
        .groupBy("word")
        .agg(
            agg.count("phrases"),
            F.count_if("modified").alias("modified"),
            F.count_if("negated").alias("negated"),
            F.count_if("is_first").alias("posts"),
            agg.sum_if(contribution > 0, contribution).alias("upward"),
            agg.sum_if(contribution < 0, contribution).alias("downward"),
        )
    )


def coverage_by_language(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute the lexicon's token and post coverage for each language."""
    # A post yields one row per distinct known word, or one if it has none. Count only its first.
    post_words = lexicon.with_known(with_tokens(posts)).select(
        normalize_language_code("lang").alias("lang"),
        F.size("tokens").alias("tokens"),
        F.size("known").alias("known_tokens"),
        F.posexplode_outer(F.array_distinct("known.word")).alias("place", "word"),
    )
    is_first = null_to_zero("place") == 0
    is_empty = F.col("tokens") == 0
    return post_words.groupBy("lang").agg(
        F.count_if(is_first).alias("posts"),
        agg.sum_if(is_first, "tokens").alias("tokens"),
        agg.sum_if(is_first, "known_tokens").alias("known_tokens"),
        agg.distinct("word", "words_used"),
        F.count_if(is_empty).alias("empty_posts"),
        F.count_if(~is_empty & F.isnull("place")).alias("unscored_posts"),
        (F.count_if(F.col("place") == 0) / F.count_if(is_first)).alias("coverage"),
    )


def count_words_by_label(posts: DataFrame) -> DataFrame:
    """Count the posts containing each word, in total and per label."""
    post_words = posts.select(
        F.explode(distinct_words("text")).alias("word"), "sentiment"
    )
    return post_words.groupBy("word").agg(agg.count(), *agg.label_counts())


def find_distinctive_words(
    posts: DataFrame, opinion_words: DataFrame, limit: int = 50
) -> DataFrame:
    """Return the most distinctive words for each label, excluding ``opinion_words``."""
    word_ratios = (
        count_words_by_label(posts)
        .join(opinion_words, "word", "left_anti")
        .select("word", "posts", unpivot_label_counts("inside_posts"))
        .filter("inside_posts > 0")
        .withColumn("outside_posts", F.col("posts") - F.col("inside_posts"))
        .withColumn("ratio", (F.col("inside_posts") + 1) / (F.col("outside_posts") + 1))
        .drop("posts")
    )
    order = [F.desc("ratio"), F.desc("inside_posts"), "word"]
    return top_n_per_group(word_ratios, ["sentiment"], order, limit)


def suggest_polarities(
    posts: DataFrame, lexicon: Lexicon, passes: int = 5, least_posts: int = 5
) -> DataFrame:
    """Estimate polarities for out-of-vocabulary words by propagating them from lexicon words.

    Each pass assigns every post the mean polarity of its words, then every unknown word the mean
    polarity of its posts. Known polarities are fixed, so they are summed once per post. If the
    vocabulary can be broadcast, the unknown-word rows are not reshuffled between passes.
    """

    def estimate_polarities(post_words: DataFrame, unknown_sum: Column) -> DataFrame:
        scored = post_words.withColumn(
            "value", (F.col("known_sum") + unknown_sum) / F.col("words")
        )
        return checkpoint(
            scored.groupBy("word").agg(agg.count(), F.avg("value").alias("value"))
        )

    sum_per_post = F.sum("value").over(Window.partitionBy("post_id"))
    with cached(_explode_unknown_words(posts, lexicon), merge_small=True) as post_words:
        estimates = estimate_polarities(post_words, F.lit(0.0))
        can_broadcast = fits_broadcast(estimates, times=max(passes - 1, 1))
        with repeated_lookup(post_words, ["word"], can_broadcast) as join_lookup:
            for _ in range(passes - 1):
                estimates = estimate_polarities(
                    join_lookup(estimates.drop("posts")), sum_per_post
                )
    return estimates.filter(F.col("posts") >= least_posts).toDF(
        "word", "posts", "suggested_polarity"
    )


def _explode_unknown_words(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per post and unknown ``word``, partitioned and sorted by ``post_id``."""
    by_post = posts.repartition("post_id").sortWithinPartitions("post_id")
    known_sum = F.aggregate(
        "known", F.lit(0.0), lambda acc, word: acc + word.entry.polarity
    )
    post_stats = lexicon.with_known(
        compute_once(by_post, "tokens", distinct_words("text"))
    ).select(
        "post_id",
        F.size("tokens").alias("words"),
        known_sum.alias("known_sum"),
        F.array_except("tokens", "known.word").alias("unknown"),
    )
    return post_stats.withColumn("word", F.explode("unknown")).drop("unknown")
