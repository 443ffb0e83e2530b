"""spark-submit launcher for the full job (summary stage, then documents).

    zip -r ledgerkit.zip ledgerkit
    spark-submit --py-files ledgerkit.zip bin/full_job.py \
        ACCOUNTS CUSTOMERS SUMMARY_OUT ADDRESSES DOCUMENTS_OUT [--single-file]
"""

from ledgerkit.plans.jobs import main

if __name__ == "__main__":
    main()
