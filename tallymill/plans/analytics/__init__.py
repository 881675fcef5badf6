"""Order analytics: rankings, shares, margins and trends."""
