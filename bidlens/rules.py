"""Labels and pricing constants used by the auction site."""

from decimal import Decimal

NO_WINNER = "No Winner"
SINGLE_BID = "Single Bid"
AUTOMATIC_BID = "BidOMatic"

# Price increment per bid.
PRICE_STEP = Decimal("0.01")
# Default fee for placing one bid; can be overridden per job.
BID_COST = Decimal("0.50")
