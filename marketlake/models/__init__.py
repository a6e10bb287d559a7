"""ML jobs on silver tables: refund risk, demand, segmentation, recommendations, duplicate listings and abuse."""
