"""Stop words for four languages. Stop word density distinguishes prose from labels and lists."""

STOP_WORDS = {
    "en": "a about after all also an and are as at be been but by can for from had has have he her his i if in into is "
    "it its more no not of on one only or our out she so than that the their there they this to up was we were what "
    "when which who will with would you",
    "de": "aber als am an auch auf aus bei bis das dass dem den der des die durch ein eine einem einen einer er es für "
    "hat ich im in ist mit nach nicht noch nur oder sich sie sind so um und vom von vor war werden wie wir wird zu "
    "zum zur über",
    "fr": "au aux avec ce ces cette comme dans de des du elle en est et il ils je la le les leur mais ne nous on ou "
    "par pas plus pour que qui sa se ses son sont sur un une vous à été",
    "es": "a al como con de del el en entre es esta este fue ha la las le lo los más no o para pero por que se si sin "
    "sobre son su sus un una y ya",
}

ALL_STOP_WORDS = frozenset(
    word for words in STOP_WORDS.values() for word in words.split()
)
