"""``python -m zvirka.llm JOB DATA_DIR OUT_DIR``"""

from zvirka.cli import get_module_jobs, main
from zvirka.llm import jobs

if __name__ == "__main__":
    main(available=get_module_jobs(jobs))
