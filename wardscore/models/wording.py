"""Vocabulary and regex patterns for parsing states, hospital types, metrics and direction from queries."""

from wardscore.plans import scorecard

# Postal codes of the states, the federal district and the territories.
STATE_CODES = {
    "alabama": "AL",
    "alaska": "AK",
    "american samoa": "AS",
    "arizona": "AZ",
    "arkansas": "AR",
    "california": "CA",
    "colorado": "CO",
    "connecticut": "CT",
    "delaware": "DE",
    "district of columbia": "DC",
    "florida": "FL",
    "georgia": "GA",
    "guam": "GU",
    "hawaii": "HI",
    "idaho": "ID",
    "illinois": "IL",
    "indiana": "IN",
    "iowa": "IA",
    "kansas": "KS",
    "kentucky": "KY",
    "louisiana": "LA",
    "maine": "ME",
    "maryland": "MD",
    "massachusetts": "MA",
    "michigan": "MI",
    "minnesota": "MN",
    "mississippi": "MS",
    "missouri": "MO",
    "montana": "MT",
    "nebraska": "NE",
    "nevada": "NV",
    "new hampshire": "NH",
    "new jersey": "NJ",
    "new mexico": "NM",
    "new york": "NY",
    "north carolina": "NC",
    "north dakota": "ND",
    "northern mariana islands": "MP",
    "ohio": "OH",
    "oklahoma": "OK",
    "oregon": "OR",
    "pennsylvania": "PA",
    "puerto rico": "PR",
    "rhode island": "RI",
    "south carolina": "SC",
    "south dakota": "SD",
    "tennessee": "TN",
    "texas": "TX",
    "utah": "UT",
    "vermont": "VT",
    "virgin islands": "VI",
    "virginia": "VA",
    "washington": "WA",
    "west virginia": "WV",
    "wisconsin": "WI",
    "wyoming": "WY",
}

EXCLUSION_PATTERN = (
    r"outside(?: of)?|not in|except(?: for| in)?|excluding|other than|anywhere but"
)

# Maps a keyword in each hospital type's name to the query pattern for that type.
TYPE_PATTERNS = {
    "federal": r"federal(?: acute care)?",
    "general": r"general acute(?: care)?",
    "acute": r"acute care",
    "rural": r"(?:small )?rural",
    "mental": r"mental health|psychiatric",
    "children": r"children(?: ?s)?|pa?ediatric",
    "long": r"long (?:stay|term)",
}

# Query pattern for each metric. Readmissions mentioned with a condition map to that condition's metric.
METRIC_PATTERNS = {
    scorecard.HEART_ATTACK.column: r"(?:readmi\w+ (?:\w+ ){0,3})?heart attacks?(?: (?:\w+ )?readmi\w+)?",
    scorecard.HEART_FAILURE.column: r"(?:readmi\w+ (?:\w+ ){0,3})?heart failure(?: (?:\w+ )?readmi\w+)?",
    scorecard.READMISSION_RATE.column: r"readmi\w+",
    scorecard.COMMUNICATION.column: r"nurses?|communicat\w+|explain\w*",
    scorecard.CLEANLINESS.column: r"clean\w*|dirt\w+|hygiene",
    scorecard.OVERALL_EXPERIENCE.column: r"experience|(?:dis|un)?satisf\w+",
    scorecard.EMERGENCY_WAIT.column: r"emergency|wait\w*",
    scorecard.SEPSIS_CARE.column: r"sepsis",
    "overall_rating": r"rated|ratings?|stars?",
}

PHRASE_DELIMITER_PATTERN = r"and|but|yet|while|plus|as well as|with|that|which"

# Positive and negative words refer to performance; low and high words refer to the raw metric value.
POSITIVE_WORDS = frozenset(
    "best better good top strong strongest clean cleanest fast fastest quick quickest".split()
)
NEGATIVE_WORDS = frozenset(
    "worst worse bad bottom poor poorest weak weakest dirty dirtiest slow slowest dissatisfied unsatisfied".split()
)
DIMINISHER_WORDS = frozenset({"least", "less"})
LOW_WORDS = DIMINISHER_WORDS | frozenset(
    "low lower lowest few fewer fewest short shorter shortest".split()
)
HIGH_WORDS = frozenset(
    "high higher highest highly many more most long longer longest".split()
)
NEGATIONS = frozenset({"not", "no", "never", "without"})
DIRECTION_WORDS = POSITIVE_WORDS | NEGATIVE_WORDS | LOW_WORDS | HIGH_WORDS | NEGATIONS

# Words that do not narrow a search, even though some are state codes or appear in hospital names.
STOP_WORDS = frozenset(
    "a also am among anywhere are as at care do does for has have hospital hospitals i in is looking me of or "
    "outcomes overall patient patients rate s scores show state the what where who".split()
)
