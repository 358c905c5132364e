"""Stop word lists for German, English, Spanish and French."""

# Articles, prepositions, conjunctions, pronouns and auxiliary verbs, in alphabetical order.
STOP_WORDS_BY_LANGUAGE = {
    "de": "als auch auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a an and are as at be by for from has have in is it not of on that the this to was with",
    "es": "al como con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec ce dans de des du en est et il la le les par pas pour que qui sur un une",
}

STOP_WORDS = tuple(
    sorted(
        {word for words in STOP_WORDS_BY_LANGUAGE.values() for word in words.split()}
    )
)
