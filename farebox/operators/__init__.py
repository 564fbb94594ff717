"""Set-based business rules: deduplication, discounts, pricing, guards and ratings."""
