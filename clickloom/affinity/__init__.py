"""Product affinity analysis: lift, bundles, nearest neighbours and the product graph."""
