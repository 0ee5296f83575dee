"""Common English sentiment words, manually scored as (polarity, subjectivity).

Only base forms are listed. ``english`` derives the regular plurals, tenses and adverbs from them.
"""

ADJECTIVES = {
    (
        1.0,
        0.9,
    ): """amazing best breathtaking brilliant ecstatic excellent exceptional exquisite
        extraordinary fabulous fantastic flawless glorious greatest heavenly immaculate impeccable
        incredible legendary magnificent marvellous marvelous masterful outstanding overjoyed
        perfect phenomenal sensational spectacular splendid stellar stunning sublime superb
        terrific unbeatable""",
    (
        0.75,
        0.8,
    ): """admirable adorable astonishing astounding awesome beautiful blessed blissful
        captivating dazzling delicious delighted delightful elated enchanting epic euphoric
        exciting exemplary exhilarating fascinating favorite favourite gorgeous great hilarious
        ideal impressive ingenious inspirational inspiring joyful joyous lovely magical radiant
        remarkable thrilled thrilling tremendous triumphant unforgettable uplifting wonderful""",
    (
        0.5,
        0.6,
    ): """accurate amusing appealing attentive attractive beneficial better brave bright
        caring charming cheerful classy clever comfortable comfy compelling confident considerate
        convenient cool cosy courageous courteous cozy creative cute dependable eager effective
        efficient effortless elegant encouraging energetic engaging enjoyable entertaining
        enthusiastic excited faithful favorable fortunate friendly fun funny generous gifted glad
        good graceful gracious grateful handsome handy happy healthy helpful heroic honest hopeful
        innovative insightful intelligent intuitive jolly kind lively lovable loyal lucky memorable
        merry neat nice optimistic peaceful pleasant pleased polished polite positive powerful
        precious productive proud refreshing relaxing relieved respectful responsive rewarding
        satisfied satisfying seamless skilled skillful sleek slick smart snappy stylish successful
        superior supportive sweet talented tasty thankful thoughtful trustworthy upbeat useful
        valuable vibrant welcoming wholesome wise witty worthwhile worthy yummy""",
    (
        0.25,
        0.4,
    ): """acceptable accessible affordable agreeable alright calm capable clean clear
        competent consistent crisp decent durable easy fair fancy fast fine flexible fresh gentle
        genuine interesting okay popular practical professional promising prompt quick reasonable
        reliable robust safe secure sensible sharp shiny sincere smooth solid speedy stable steady
        strong sturdy sunny swift tidy warm""",
    (
        -0.25,
        0.4,
    ): """awkward bland bulky chaotic cheesy cloudy cluttered cold complicated confusing
        costly cramped crowded delayed difficult doubtful drab dubious dull expensive flat flimsy
        forgettable hard inconsistent inconvenient late limited loud mediocre meh messy noisy odd
        outdated overrated predictable pricey questionable repetitive risky rough shaky skeptical
        slow stale strange stuck tired tough tricky uncertain unclear uneasy unimpressed vague weak
        weird""",
    (
        -0.5,
        0.6,
    ): """afraid annoying anxious arrogant ashamed bad bitter bleak bloated bored boring
        broken buggy careless clumsy clunky crappy creepy defective dirty dodgy dreary dumb
        embarrassing exhausted exhausting fake faulty flaky flawed foolish glitchy gloomy greedy
        grim grumpy guilty harsh helpless ignorant inaccurate inadequate ineffective inefficient
        inferior irritating lacklustre lackluster laggy lame lazy lonely lousy misleading negative
        nervous overpriced pessimistic pointless poor rude sad scared scary selfish shabby shady
        shoddy sick silly sloppy sluggish smelly sour stressful subpar suspicious tacky tedious
        tiresome uncomfortable underwhelming unfair unfortunate unfriendly unhappy unhealthy
        unhelpful unlucky unpleasant unprofessional unreliable unresponsive unsafe unstable upset
        wasteful worried worse wrong""",
    (
        -0.75,
        0.8,
    ): """absurd abusive alarming angry brutal corrupt cruel dangerous deceptive
        depressed depressing disappointed disappointing dishonest dismal disturbing evil filthy foul
        fraudulent frightening frustrating gross harmful hateful heartbreaking heartbroken hopeless
        hostile idiotic incompetent insulting mad miserable nasty obnoxious offensive outrageous
        painful pitiful reckless ridiculous rotten shameful shocking stupid toxic tragic ugly
        unacceptable unusable useless worthless""",
    (
        -1.0,
        0.9,
    ): """abominable abysmal appalling atrocious awful catastrophic deplorable despicable
        devastated devastating dire disastrous disgraceful disgusting dreadful furious ghastly
        hideous horrendous horrible horrid horrific horrifying infuriating insufferable intolerable
        livid pathetic repulsive revolting sickening terrible terrifying unbearable vile worst
        wretched""",
}

VERBS = {
    (0.75, 0.8): "adore amaze cherish delight excel love rejoice thrill",
    (
        0.5,
        0.6,
    ): """admire applaud appreciate celebrate congratulate enjoy flourish impress improve
        inspire laugh praise prosper recommend satisfy shine smile succeed thank thrive""",
    (0.25, 0.4): "accomplish achieve agree approve boost recover relax solve welcome",
    (-0.25, 0.4): "bother confuse delay doubt miss stall struggle",
    (
        -0.5,
        0.6,
    ): """annoy blame collapse complain crash cry damage dislike embarrass fail fear hurt
        ignore irritate neglect offend regret reject suck suffer waste worry""",
    (
        -0.75,
        0.8,
    ): """betray cheat destroy disappoint disgust dread frustrate hate infuriate insult
        ruin wreck""",
    (-1.0, 0.9): "despise detest loathe",
}

NOUNS = {
    (1.0, 0.9): "masterpiece perfection triumph",
    (0.75, 0.8): "blessing bliss excellence gem genius happiness joy lifesaver miracle",
    (
        0.5,
        0.6,
    ): """achievement bargain beauty breakthrough champion congrats congratulation hero
        improvement kudos pleasure success victory win winner wow yay""",
    (-0.25, 0.4): "bug concern downside drawback error flaw glitch issue lag problem",
    (
        -0.5,
        0.6,
    ): """annoyance complaint failure flop hassle headache letdown loss mess mistake
        nonsense nuisance outage pain pity sadness shame trouble ugh""",
    (
        -0.75,
        0.8,
    ): """anger crap crisis disappointment fiasco fraud frustration garbage idiot junk
        liar loser misery outrage ripoff rubbish scam scandal tragedy trash""",
    (-1.0, 0.9): "catastrophe disaster disgrace nightmare",
}

# Derived forms that do not carry the sentiment of their base word.
NEUTRAL_FORMS = "clearly lately later latest roughly"

# Modifiers, keyed by the multiplier they apply to the next word.
MODIFIERS = {
    1.6: """absolutely completely exceptionally extremely hugely immensely incredibly insanely
        ridiculously terribly totally unbelievably utterly""",
    1.3: """deeply especially genuinely highly particularly really remarkably seriously so super
        thoroughly too truly very""",
    0.7: "fairly kinda moderately mostly pretty quite rather somewhat sorta",
    0.4: "barely hardly marginally mildly scarcely slightly",
}

# Apostrophes are omitted because text cleaning strips them.
NEGATIONS = """aint arent cannot cant couldnt didnt doesnt dont isnt neither never no nor not
    nothing wasnt werent without wont wouldnt"""
