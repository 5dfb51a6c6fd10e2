"""Name -> runner table for the command line and the test suite."""

from __future__ import annotations

from kestrel.jobs import commerce, frames, learning, ratings, streams

QUERIES = {
    "movie_rating_summary": ratings.movie_rating_summary,
    "top_rated_movie": ratings.top_rated_movie,
    "genre_ratings": ratings.genre_ratings,
    "genre_stage_counts": ratings.genre_stage_counts,
    "ratings_by_gender": ratings.ratings_by_gender,
    "ratings_by_gender_report": ratings.ratings_by_gender_report,
    "ratings_by_age_band": ratings.ratings_by_age_band,
    "ratings_by_occupation": ratings.ratings_by_occupation,
    "ratings_by_year": ratings.ratings_by_year,
    "gender_value_ratings": ratings.gender_value_ratings,
    "movie_genre_pairs": ratings.movie_genre_pairs,
    "rating_reference_audit": ratings.rating_reference_audit,
    "user_profile_audit": ratings.user_profile_audit,
    "duplicate_rating_lines": ratings.duplicate_rating_lines,
    "occupation_age_band_ratings": ratings.occupation_age_band_ratings,
    "genre_ratings_by_year": ratings.genre_ratings_by_year,
    "movie_distinct_raters_approx": ratings.movie_distinct_raters_approx,
    "genre_median_rating_approx": ratings.genre_median_rating_approx,
    "rating_line_audit": ratings.rating_line_audit,
    "ratings_ingest": ratings.ratings_ingest,
    "commerce_schema_report": commerce.commerce_schema_report,
    "shop_csv_ingest": commerce.shop_csv_ingest,
    "csv_schema_report": commerce.csv_schema_report,
    "commerce_overview": commerce.commerce_overview,
    "orders_by_country": commerce.orders_by_country,
    "top_countries": commerce.top_countries,
    "orders_by_month": commerce.orders_by_month,
    "orders_by_month_report": commerce.orders_by_month_report,
    "review_score_summary": commerce.review_score_summary,
    "review_score_distribution": commerce.review_score_distribution,
    "review_score_chart": commerce.review_score_chart,
    "delivery_status_distribution": commerce.delivery_status_distribution,
    "delivery_scorecard": commerce.delivery_scorecard,
    "delivery_input_audit": commerce.delivery_input_audit,
    "reviews_ingest": commerce.reviews_ingest,
    "customers_dedup": commerce.customers_dedup,
    "sales_table_build": commerce.sales_table_build,
    "products_bought_together": commerce.products_bought_together,
    "customer_cohort_retention": commerce.customer_cohort_retention,
    "review_score_by_delivery_delay": commerce.review_score_by_delivery_delay,
    "customer_value_scores": commerce.customer_value_scores,
    "complaint_phrases": commerce.complaint_phrases,
    "seller_delivery_scorecard": commerce.seller_delivery_scorecard,
    "delivery_status_by_month": commerce.delivery_status_by_month,
    "review_score_by_country": commerce.review_score_by_country,
    "country_distinct_customers_approx": commerce.country_distinct_customers_approx,
    "order_reference_audit": commerce.order_reference_audit,
    "item_handover_days": commerce.item_handover_days,
    "frame_message_parse": frames.frame_message_parse,
    "frame_message_audit": frames.frame_message_audit,
    "decode_frames": frames.decode_frames,
    "remove_backgrounds": frames.remove_backgrounds,
    "segment_frames": frames.segment_frames,
    "resize_frames": frames.resize_frames,
    "transcode_frames": frames.transcode_frames,
    "frame_payloads": frames.frame_payloads,
    "frame_rate_limit": frames.frame_rate_limit,
    "frame_arrival_delay_approx": frames.frame_arrival_delay_approx,
    "frame_gap_report": frames.frame_gap_report,
    "duplicate_frame_messages": frames.duplicate_frame_messages,
    "ratings_stream_movie_stats": streams.ratings_stream_movie_stats,
    "ratings_stream_daily_counts": streams.ratings_stream_daily_counts,
    "orders_stream_month_counts": streams.orders_stream_month_counts,
    "frame_stream_to_table": streams.frame_stream_to_table,
    "frames_per_camera_minute_stream": streams.frames_per_camera_minute_stream,
    "frame_background_stream": streams.frame_background_stream,
    "rating_prediction": learning.rating_prediction,
    "movie_recommendations": learning.movie_recommendations,
    "similar_movies": learning.similar_movies,
    "review_score_classifier": learning.review_score_classifier,
    "seller_monthly_revenue": commerce.seller_monthly_revenue,
    "category_delivery_status": commerce.category_delivery_status,
    "user_rating_activity": ratings.user_rating_activity,
    "frame_rate_limit_stream": streams.frame_rate_limit_stream,
    "rating_value_distribution": ratings.rating_value_distribution,
    "shard_time_span": ratings.shard_time_span,
    "review_response_days": commerce.review_response_days,
}
