"""Pairs of (report, reference SQL) checked against each other."""

from hirelens.operators import clean, demand, fit, job_matches, market, moves, pay, pay_history, skills, star, trends
from hirelens.plans import ingest, inputs, reports, warehouse
from hirelens.streaming import clean_stream, feed_stream

REPORT_SQL = {
    "clean_postings": (reports.clean_postings_rows, clean.CLEAN_POSTINGS_SQL),
    "cleaning_report": (reports.cleaning_report, clean.CLEANING_REPORT_SQL),
    "tag_skills": (reports.tag_skills_rows, skills.TAG_SKILLS_SQL),
    "skill_demand": (reports.skill_demand, demand.SKILL_DEMAND_SQL),
    "skill_demand_overall": (reports.skill_demand_overall, demand.SKILL_DEMAND_OVERALL_SQL),
    "top_skills": (reports.top_skills, demand.TOP_SKILLS_SQL),
    "monthly_skill_demand": (reports.monthly_skill_demand, trends.MONTHLY_SKILL_DEMAND_SQL),
    "career_moves": (reports.career_moves, moves.CAREER_MOVES_SQL),
    "skill_category_totals": (reports.skill_category_totals, demand.SKILL_CATEGORY_TOTALS_SQL),
    "skill_hierarchy": (reports.skill_hierarchy, demand.SKILL_HIERARCHY_SQL),
    "skill_stats": (reports.skill_stats, demand.SKILL_STATS_SQL),
    "skill_category_matrix": (reports.skill_category_matrix, demand.SKILL_CATEGORY_MATRIX_SQL),
    "skill_cooccurrence": (reports.skill_cooccurrence, demand.SKILL_COOCCURRENCE_SQL),
    "posting_skills": (reports.posting_skills, star.POSTING_SKILLS_SQL),
    "enrich_postings": (reports.enrich_postings, star.ENRICH_POSTINGS_SQL),
    "star_integrity_audit": (reports.star_integrity_audit, star.STAR_INTEGRITY_AUDIT_SQL),
    "salaried_postings": (reports.salaried_postings, pay.SALARIED_POSTINGS_SQL),
    "salary_by_category": (reports.salary_by_category, pay.SALARY_BY_CATEGORY_SQL),
    "salary_summary": (reports.salary_summary, pay.SALARY_SUMMARY_SQL),
    "salary_box_stats": (reports.salary_box_stats, pay.SALARY_BOX_STATS_SQL),
    "salary_by_seniority": (reports.salary_by_seniority, pay.SALARY_BY_SENIORITY_SQL),
    "skill_salary_premium": (reports.skill_salary_premium, pay.SKILL_SALARY_PREMIUM_SQL),
    "summary_stats": (reports.summary_stats, market.SUMMARY_STATS_SQL),
    "market_overview": (reports.market_overview, market.MARKET_OVERVIEW_SQL),
    "category_share": (reports.category_share, market.CATEGORY_SHARE_SQL),
    "attribute_distribution": (reports.attribute_distribution, market.ATTRIBUTE_DISTRIBUTION_SQL),
    "coverage_profile": (reports.coverage_profile, market.COVERAGE_PROFILE_SQL),
    "company_tiers": (reports.company_tiers, market.COMPANY_TIERS_SQL),
    "top_companies": (reports.top_companies, market.TOP_COMPANIES_SQL),
    "jobs_by_city": (reports.jobs_by_city, market.JOBS_BY_CITY_SQL),
    "top_cities": (reports.top_cities, market.TOP_CITIES_SQL),
    "modal_values": (reports.modal_values, market.MODAL_VALUES_SQL),
    "profile_fit_score": (reports.profile_fit_score, fit.PROFILE_FIT_SCORE_SQL),
    "profile_overlap": (reports.profile_overlap, fit.PROFILE_OVERLAP_SQL),
    "posting_qualification": (reports.posting_qualification, fit.POSTING_QUALIFICATION_SQL),
    "qualification_by_category": (reports.qualification_by_category, fit.QUALIFICATION_BY_CATEGORY_SQL),
    "posting_qualification_large": (reports.posting_qualification_large, fit.POSTING_QUALIFICATION_LARGE_SQL),
    "candidate_job_matches": (reports.candidate_job_matches, job_matches.CANDIDATE_JOB_MATCHES_SQL),
    "next_skill_to_learn": (reports.next_skill_to_learn, fit.NEXT_SKILL_TO_LEARN_SQL),
    "skill_fit": (reports.skill_fit, fit.SKILL_FIT_SQL),
    "owned_skills": (reports.owned_skills, fit.OWNED_SKILLS_SQL),
    "skill_gaps": (reports.skill_gaps, fit.SKILL_GAPS_SQL),
    "top_skill_coverage": (reports.top_skill_coverage, fit.TOP_SKILL_COVERAGE_SQL),
    "sample_postings": (reports.sample_postings, reports.SAMPLE_POSTINGS_SQL),
    "key_findings": (reports.key_findings, reports.KEY_FINDINGS_SQL),
}



REPORT_SQL.update(
    {
        "skill_dictionary_terms": (inputs.skill_dictionary_terms, skills.SKILL_DICTIONARY_TERMS_SQL),
        "feed_pay_history": (inputs.feed_pay_history, pay_history.FEED_PAY_HISTORY_SQL),
        "parse_pay_text": (inputs.parse_pay_text, inputs.PARSE_PAY_TEXT_SQL),
        "document_term_matches": (inputs.document_term_matches, inputs.DOCUMENT_TERM_MATCHES_SQL),
        "ingest_sources": (ingest.ingest_sources, ingest.INGEST_SOURCES_SQL),
        "ingest_coverage": (ingest.ingest_coverage, ingest.INGEST_COVERAGE_SQL),
        "ingest_feed_limited": (ingest.ingest_feed_limited, ingest.INGEST_FEED_LIMITED_SQL),
        "load_star_schema": (warehouse.load_star_schema, warehouse.LOAD_STAR_SCHEMA_SQL),
        "export_bi_tables": (warehouse.export_bi_tables, warehouse.EXPORT_BI_TABLES_SQL),
        "postings_csv_round_trip": (warehouse.postings_csv_round_trip, warehouse.POSTINGS_CSV_ROUND_TRIP_SQL),
        "load_validation_report": (warehouse.load_validation_report, warehouse.LOAD_VALIDATION_REPORT_SQL),
        "full_market_refresh": (warehouse.full_market_refresh, warehouse.FULL_MARKET_REFRESH_SQL),
        "posted_vs_survey_pay": (warehouse.posted_vs_survey_pay, warehouse.POSTED_VS_SURVEY_PAY_SQL),
        "stream_feed_ingest": (feed_stream.stream_feed_ingest, ingest.STREAM_FEED_INGEST_SQL),
        "stream_clean_postings": (clean_stream.stream_clean_postings, clean.CLEAN_POSTINGS_SQL),
    }
)
