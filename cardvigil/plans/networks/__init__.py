"""Network analysis of the cards, merchants and locations linked by reported fraud."""
