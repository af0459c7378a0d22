"""Static lookups for the shop's markets and towns. Keys match the spelling in the source data."""

# ISO 3166 code of each market.
COUNTRY_CODES = {
    "Brasil": "BR",
    "Colombia": "CO",
    "Ecuador": "EC",
    "España": "ES",
    "Holanda": "NL",
    "India": "IN",
    "Italia": "IT",
    "Suiza": "CH",
    "Turquia": "TR",
}

# Sea or ocean that the shop assigns to each market.
COUNTRY_SEAS = {
    "Brasil": "Atlantico",
    "Colombia": "Pacifico",
    "Ecuador": "Pacifico",
    "España": "Mediterraneo",
    "Holanda": "Atlantico",
    "India": "Indico",
    "Italia": "Mediterraneo",
    "Suiza": "Mediterraneo",
    "Turquia": "Indico",
}

# IATA code of each town's main airport.
TOWN_AIRPORTS = {
    "Amsterdam": "AMS",
    "Ankara": "ESB",
    "Asuncion": "ASU",
    "Bombay": "BOM",
    "Madrid": "MAD",
    "Quito": "UIO",
    "Rio de Janeiro": "GIG",
    "Roma": "FCO",
}
